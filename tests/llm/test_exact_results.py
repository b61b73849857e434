"""Token ids of odd texts against the plain library call, and groups of equal texts in shards."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cronica.llm import shards, tokens
from cronica.llm.jobs import tokenizer_file


def test_texts_with_added_tokens_get_the_ids_of_a_plain_call():
    # Made-up texts that contain the strings of special tokens.
    texts = ["", "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>\ny  z", "<|startoftext|>Hello, world", "plain words, no more", "<|endoftext"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        content = tokenizer_file(name)
        plain = Tokenizer.from_buffer(content)
        want = [b"".join(i.to_bytes(4, "little") for i in plain.encode(t, add_special_tokens=False).ids) for t in texts]
        assert tokens.encoder(content).encode(texts) == want


def test_groups_of_equal_texts_stay_whole(spark):
    # 400 made-up texts with ten copies each, and one group that is larger than a shard.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2((F.col("id") % 400).cast("string"), 256).alias("text"))
    held = collections.defaultdict(set)
    for r in shards.sharded(docs, 24).collect():
        held[r.text].add(r.shard)
    assert len(held) == 400 and all(len(s) == 1 for s in held.values())
    large = docs.union(spark.range(4000, 8000).select("id", F.lit("x" * 64)))
    sizes = collections.Counter(r.shard for r in shards.sharded(large, 24).collect())
    assert len(sizes) == 24 and max(sizes.values()) < 1.2 * min(sizes.values())


def test_ids_of_random_texts_are_those_of_a_plain_call():
    # Made-up texts of characters that tokenizers treat in different ways.
    rng, some = random.Random(5), [*"  \n\t\r\0absTzéßΣİŉ中½'’.,-(5", "́", "\xa0", "\x85", "\x1c", "​", "'s", " don't", "the"]
    texts = ["".join(rng.choices(some, k=rng.randint(0, 14))) for _ in range(10_000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        content = tokenizer_file(name)
        want = [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_buffer(content).encode_batch(texts, add_special_tokens=False)]
        assert tokens.encoder(content).encode(texts) == want


def test_words_of_letters_go_to_the_model_at_once():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        coder = tokens.encoder(tokenizer_file(name))
        want = np.array(coder.tokenizer.encode("Ein Café und Tee", add_special_tokens=False).ids, "<u4").tobytes()
        coder.tokenizer = Tokenizer(models.BPE())  # knows no word
        assert coder.encode(["Ein Café und Tee"]) == [want]
