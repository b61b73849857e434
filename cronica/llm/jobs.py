"""Jobs over the stored corpus tables; each takes a session and the folder of the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.llm import (contamination, divergence, neighbours, packing, passages, quality, shards, simhash, token_files,
                         turn_trie)
from cronica.session import fresh_path
from cronica.sources.tables import read_table

# The id that ends a document.
END = 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), words=3, bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words inside every document, the items they come from, and whether they are too many."""
    found = contamination.flagged(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                                  keep=["doc_id"])
    names = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and which documents those are."""
    return passages.without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    path = fresh_path(spark, "tokens")
    token_files.write(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END)
    return token_files.read(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never sees the labels of every fifth one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.fit_from(docs, labels)
    return quality.scored(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size in bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return shards.sharded(docs, 24).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    found = packing.packed(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END)
    pieces = found.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.col("ids").substr((F.col("p.offset") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return pieces.select(F.col("p.key").alias("doc_id"), "p.piece", "p.start", "p.length",
                         F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence.divergence(read_table(spark, sf_dir, "documents"))


def conversation_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of conversations whose first turns are those of the first one of their family of 20."""
    turns = turn_trie.numbered_turns(read_table(spark, sf_dir, "conversations"))
    return turn_trie.trie(turn_trie.rebuilt(turns))
