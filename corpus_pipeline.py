"""Raw documents to packed training sequences: the stages of the corpus pipeline and their order.

Each stage takes the documents that the stage before it kept.  Between stages the documents are
written as Parquet, so a stage that fails can be run again from there.

All stages take null, empty and very long texts, repeated rows and an empty table.  Columns other than doc_id,
text and n_chars pass through untouched, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.llm import contamination, packing, passages, quality, simhash
from cronica.llm.jobs import END, tokenizer_file
from cronica.session import stored
from cronica.sources.tables import read_table


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that no operator can take them for its own."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns of bundled documents, with the text as it is now."""
    return rows.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled documents.

    A null text is judged like an empty one.
    """
    model = quality.fit_from(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _restored(quality.scored(_bundled(docs), model).where(F.col("score") >= quality.ACCEPTED), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, those without an id last.

    Texts without words (null, empty, blank) are one group.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("mark"))
    named = _bundled(docs).withColumn("own_key", own)
    found = simhash.near_duplicates(named, key="own_key", words=3, bits=3)
    first = found.where("own_key = component_id").groupBy("own_key").agg((F.count("*") > 1).alias("repeated"))
    # Only rows equal in id and text are compared again.
    single = named.join(first.where("not repeated"), "own_key", "left_semi")
    several = named.join(first.where("repeated"), "own_key", "left_semi").dropDuplicates(["own_key"])
    return _restored(single.union(several), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document has; n_chars follows the text.

    Null texts stay null, and a text that consists of repeats becomes empty.
    """
    kept = _restored(passages.without_repeats(_bundled(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than a trace of a benchmark item; null texts hold nothing and stay."""
    found = contamination.flagged(_bundled(docs), read_table(spark, sf_dir, "benchmark"))
    return _restored(found.where(~F.col("contaminated")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, with the documents in each."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"), END)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
