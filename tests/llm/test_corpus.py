"""Corpus operators on small made-up rows, odd ones included, against plain Python or exact round trips."""

import collections
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cronica.llm import (contamination, fixity, fingerprints, links, packing, passages, quality, shards, simhash,
                         token_files, url_lists)
from cronica.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, row string, score string, items string, shard string, blocked string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


# Made-up texts: null, empty, blank, ties, repeated rows, a very long one; and columns named like results.
LONG = prose(1, 20000)
ODD = [(i, t, "r", "s", "i", "h", "b") for i, t in enumerate(
    [None, "", "  \n\t ", "one", "One", "one two", "é̀ ß 𝒳 \u0000x", LONG, prose(2, 300), prose(2, 300), "a " * 700,
     "line\n" * 50, prose(3, 30)])] + [(3, "one", None, None, None, None, None), (None, "no id", "r", "s", "i", "h", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def test_fingerprints(spark, docs, empty):
    sig = fingerprints.signature(F.col("text"))
    rows = docs.select("text", sig.alias("s"), fingerprints.as_text(sig).alias("t")).collect()
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[r.text].add(r.t)
    assert all(len(v) == 1 for v in by_text.values())
    assert by_text[None] == by_text[""] == {""}
    base = prose(5, 400).split()
    swapped, edited = base[200:] + base[:200], base[:390] + ["new"] * 10
    pair = spark.createDataFrame([(" ".join(base), " ".join(x)) for x in (base, edited, swapped, prose(6, 400).split())], "a string, b string")
    near = [r[0] for r in pair.select(fingerprints.likeness(*(fingerprints.signature(F.col(c)) for c in "ab"))).collect()]
    assert near[0] == 1.0 and near[1] > 0.7 and 0.2 < near[2] < near[1] and near[3] == 0.0
    assert empty.select(sig).count() == 0


def test_simhash_components_match_all_pairs(spark, docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ODD)
    base, rng = 0x123456789ABCDEF, random.Random(3)
    prints = {base} | {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))) for _ in range(1500)}
    prints |= {rng.getrandbits(63) for _ in range(500)}
    found = links.groups(simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "id long")))
    roots = {r.id: r.root for r in found.collect()}
    values, own = np.array(sorted(prints)), {}
    for p in values.tolist():  # flood fill over exact distances
        if p not in own:
            own[p], front = p, [p]
            while front:
                near = values[np.bitwise_count(values ^ front.pop()) <= 3].tolist()
                new = [x for x in near if x not in own]
                own.update(dict.fromkeys(new, p))
                front += new
    groups = lambda names: {frozenset(k for k in prints if names(k) == n) for n in {names(k) for k in prints}}
    assert groups(lambda k: roots.get(k, k)) == groups(own.get)
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert links.groups(chain).select("root").distinct().count() == 1


def test_repeated_passages_go_and_clean_texts_stay(spark, docs, empty):
    passage = prose(9, 70)
    texts = {i: f"{prose(100 + i, 60)} left{i} {passage}\nright{i} {prose(200 + i, 60)}" for i in range(6)} | {9: prose(10, 400)}
    out = {r.doc_id: r for r in passages.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert out[0].text == texts[0] and out[9].text == texts[9]
    for i in range(1, 6):
        assert out[i].repeats_of == [0] and out[i].n_removed == 70
        assert out[i].text == f"{prose(100 + i, 60)} left{i} right{i} {prose(200 + i, 60)}"
    odd = passages.without_repeats(docs)
    assert odd.count() == len(ODD) and set(docs.columns) < set(odd.columns)
    assert odd.where("doc_id = 9 and text = ''").count() == 1  # a copy of the text before it
    assert passages.without_repeats(empty).count() == 0
    bands, rows = passages.tuned_bands()
    assert 1 - (1 - passages.SIMILAR**rows)**bands >= passages.RECALL


def test_repeated_phrases_shared_with_another_text_go(spark):
    # Made-up texts: phrases of 1 to 8 words said over and over, with different words around them.
    texts, n = {}, {}
    for period in range(1, 9):
        phrase = prose(period, period).split()
        for copy, length in enumerate((60, 40 if period % 2 else 300)):
            i = 10 * period + copy
            n[i] = length
            texts[i] = f"{prose(300 + i, 50)} {' '.join((phrase * (length + 1))[copy:copy + length])} {prose(500 + i, 50)}"
    out = passages.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for r in out:
        assert r.n_removed == (n[r.doc_id] if r.doc_id % 10 else 0)
        assert r.text == (f"{prose(300 + r.doc_id, 50)} {prose(500 + r.doc_id, 50)}" if r.doc_id % 10 else texts[r.doc_id])


def test_near_copied_paragraphs_go_whole(spark):
    # Made-up paragraphs with one or two words changed, as one line or as a block of short lines.
    def changed(words, *places):
        return [f"new{i}" if i in places else w for i, w in enumerate(words)]

    line, block = prose(31, 60).split(), prose(32, 100).split()
    lines = lambda words: "\n".join(" ".join(words[i:i + 10]) for i in range(0, len(words), 10))
    own = {i: f"{prose(600 + i, 80)}\n\n" for i in range(4)}
    texts = {0: own[0] + " ".join(line), 1: own[1] + " ".join(changed(line, 30)),
             2: own[2] + lines(block), 3: own[3] + lines(changed(block, 33, 66))}
    out = {r.doc_id: r for r in passages.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.text for i, r in out.items()} == {0: texts[0], 1: own[1], 2: texts[2], 3: own[3]}
    assert [(out[i].n_removed, out[i].repeats_of) for i in (1, 3)] == [(60, [0]), (100, [2])]


def test_similar_shingle_sets_are_connected():
    rng = random.Random(4)
    sets = [[rng.randrange(40) for _ in range(rng.randint(1, 12))] for _ in range(150)]
    sets += [[x for x in s if rng.random() < 0.95] or s for s in sets for _ in range(3)]
    sets = [set(s) | {99} for s in sets]
    found = passages._jaccard([np.array(sorted(s)) for s in sets])
    root = list(range(len(sets)))
    for i, j in found:
        root[j] = i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            assert len(a & b) < passages.SIMILAR * len(a | b) or root[i] == root[j]


def test_contamination_matches_a_plain_search(spark, docs, empty):
    item = prose(20, 40).split()
    items = [(1, " ".join(item)), (2, "just five words of text"), (3, None), (4, ""), (5, " ".join(item[:20])), (None, prose(21, 30))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = [(0, " ".join(["x"] * 50 + item[3:16] + ["y"] * 50)), (1, " ".join(item[3:15])), (2, "It is Just FIVE words, of text!"),
             (3, " ".join(item * 3)), (4, prose(21, 30)), (5, prose(22, 900) + " " + " ".join(item[:13])), (6, None)]
    rows = {r.doc_id: r for r in contamination.flagged(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert [rows[i].n_hit for i in range(7)] == [13, 0, 5, 120, 30, 13, 0]
    assert [rows[i].items for i in range(7)] == [[1, 5], [], [2], [1, 5], [None], [1, 5], []]
    assert [rows[i].contaminated for i in range(7)] == [True, False, True, True, True, False, False]
    assert contamination.flagged(docs, bench).count() == len(ODD)
    assert contamination.flagged(empty, bench).count() == 0
    assert contamination.flagged(docs, bench.limit(0)).where("contaminated").count() == 0


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(0, 300))
        ids = rng.integers(0, 2**64, n, np.uint64) >> rng.integers(0, 64, n).astype(np.uint64)
        ends = np.sort(np.append(rng.integers(0, n + 1, 3), n))
        words, word_ends = token_files.pack(ids, ends)
        for a, b, c, d in zip([0, *ends], ends, [0, *word_ends], word_ends):
            assert (token_files.unpack(words[c:d]) == ids[a:b]).all()


def test_token_files_and_packing(spark, docs, empty, tokenizer, scratch):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_buffer(tokenizer)
    ids = lambda t: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    expected = collections.Counter((r[0], ids(r[1])) for r in ODD)
    token_files.write(docs, f"{scratch}/t", tokenizer, 2)
    rows = token_files.read(spark, f"{scratch}/t").orderBy("start").collect()
    assert collections.Counter((r.key, bytes(r.ids)) for r in rows) == expected
    assert [r.start for r in rows] == [sum(len(x.ids) // 4 for x in rows[:i]) for i in range(len(rows))]
    sequences, pieces = packing.packed(docs, tokenizer, 2, 256).collect(), []
    for s in sequences:
        assert sum(p.length for p in s.pieces) == len(s.ids) // 4 <= 256
        pieces += [(p.key, p.piece, p.start, bytes(s.ids[4 * p.offset:4 * (p.offset + p.length)])) for p in s.pieces]
    assert sum(len(x[3]) for x in pieces) == sum(len(k[1]) * n for k, n in expected.items())
    whole = b"".join(x[3] for x in sorted((p for p in pieces if p[0] == 7), key=lambda p: p[1]))
    assert whole == ids(LONG)
    assert len(sequences) <= 1.02 * sum(len(x[3]) for x in pieces) / 4 / 256 + 1
    token_files.write(empty, f"{scratch}/e", tokenizer, 2)
    assert token_files.read(spark, f"{scratch}/e").count() == packing.packed(empty, tokenizer, 2).count() == 0


def test_packing_mixes_a_table_sorted_by_length(spark, tokenizer):
    # Made-up texts of about 600 and 400 tokens, each length in partitions of its own.
    texts = [(i, " a" * (595 if i < 400 else 395)) for i in range(800)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2), "doc_id long, text string")
    assert packing.packed(docs, tokenizer, 2).count() < 480


def test_best_fit_fills_the_fullest_bin():
    assert sorted(map(sorted, packing.best_fit([5, 7, 3, 2, 3], 10))) == [[0, 3, 4], [1, 2]]


def test_shards(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(
        F.repeat(F.col("id").cast("string"), (F.col("id") % 7).cast("int"))).alias("text"))
    rows = shards.sharded(many, 8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += len(r.text) + 8
        slots[r.shard].append(r.slot)
    assert len(rows) == 4000 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.sharded(docs, 3).count() == len(ODD) and shards.sharded(empty, 3).count() == 0


def test_quality_on_held_out_texts(spark, docs, empty):
    good = [(i, prose(i, 80).capitalize() + ".", 1) for i in range(150)]
    bad = [(i, " ".join(w + "***" for w in prose(i, 80).split()), 0) for i in range(150, 200)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_from(labelled.select("doc_id", "text"), labelled.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    held = quality.scored(labelled.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= quality.ACCEPTED) == (r.quality == 1) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.scored(docs, model).collect())
    assert quality.scored(empty, model).count() == 0
    assert quality.scored(docs, quality.fit_from(labelled.limit(0), labelled.limit(0))).where("score between 0 and 1").count() == len(ODD)


def test_fixity_finds_exactly_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 900).cast("int")).alias("html"))
    records = fixity.warc_records(pages)
    other = (records.where("key <> 77").withColumn("content", F.when(F.col("key") == 2500, F.lit(b"?")).otherwise(F.col("content")))
             .union(spark.createDataFrame([("new.warc", 5, None, 1)], records.schema)))
    one, two = fixity.hash_tree(records), fixity.hash_tree(other)
    places = {(r.archive, r.offset): r.key for r in records.collect()}
    found = {(places.get((r.archive, r.offset)), r.status) for r in fixity.differences(one, two).collect()}
    assert found == {(77, "missing in two"), (2500, "changed"), (None, "missing in one")}
    assert fixity.differences(one, fixity.hash_tree(records)).count() == 0
    nothing = fixity.hash_tree(records.limit(0))
    assert nothing.root is None and fixity.differences(nothing, one).count() == 3000


def test_lists_hold_from_their_dates(spark):
    changes = spark.createDataFrame([("l", "Bad.org", True, "2020-01-10"), ("l", "bad.org", False, "2020-03-05"), ("l", "bad.org", True, "2021-01-01"),
                                     ("l", "ok.org/ads", True, "2020-01-01"), ("l", None, True, "2020-01-01")],
                                    "list string, pattern string, listed boolean, since string").withColumn("since", F.to_timestamp("since"))
    visits = [("http://www.bad.org/x", "2020-01-09", 0), ("http://www.bad.org/x", "2020-01-10", 1), ("https://BAD.org", "2020-03-04", 1),
              ("http://bad.org/", "2020-03-05", 0), ("http://bad.org/", "2024-06-01", 1), ("http://notbad.org/", "2020-02-01", 0),
              ("http://ok.org/ads/1", "2020-02-01", 1), ("http://ok.org/news", "2020-02-01", 0), ("::no address", "2020-02-01", 0),
              (None, "2020-02-01", 0), ("http://bad.org/", None, 0), ("https://BAD.org", "2020-03-04", 1)]
    captures = spark.createDataFrame(visits, "url string, fetched_at string, blocked int").select(
        "url", F.to_timestamp("fetched_at").alias("fetched_at"), F.col("blocked").alias("expected"), F.lit("x").alias("blocked"))
    rows = url_lists.judged(captures, changes).collect()
    assert len(rows) == len(visits) and all(r.blocked == bool(r.expected) for r in rows)
    assert url_lists.judged(captures.limit(0), changes).count() == 0
    assert url_lists.judged(captures, changes.limit(0)).where("blocked").count() == 0


def test_lists_hold_for_deeper_paths_and_pages(spark):
    changes = spark.createDataFrame([("l", p, True) for p in ("ok.org/a/b", "ok.org/c/d/page.html", "ok.org/e/")],
                                    "list string, pattern string, listed boolean").withColumn("since", F.to_timestamp(F.lit("2020-01-01")))
    visits = {"http://ok.org/a/b": 1, "http://ok.org/A/b/x/y": 1, "http://ok.org/a/bc": 0, "http://ok.org/a": 0, "http://ok.org": 0,
              "http://ok.org/c/d/page.html": 1, "http://ok.org/c/d/other.html": 0, "http://ok.org/e/f": 1, "http://www.ok.org/a/b": 0}
    captures = spark.createDataFrame(list(visits.items()), "url string, expected int").withColumn("fetched_at", F.to_timestamp(F.lit("2020-02-01")))
    rows = url_lists.judged(captures, changes).collect()
    assert {r.url: int(r.blocked) for r in rows} == visits


def test_one_row_of_every_near_duplicate_group_stays(spark):
    # Made-up rows: without an id, loaded twice, and two texts under one id.
    a, b, c, d = (prose(700 + i, 200) for i in range(4))
    rows = [(None, a), (None, b), (1, b), (2, c), (2, c), (3, d), (3, a), (4, d)]
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, out.collect())) == sorted([(1, b), (2, c), (3, d), (3, a)])


def test_pipeline_stages_handle_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.createDataFrame([(*r[:2], "en", None, None, "x") for r in ODD], "doc_id long, text string, lang string, source string, n_chars long, score string")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() > 0 or name == "quality classifier"
        assert name == "packing" or out.columns == docs.columns
        stage(spark, docs.limit(0), folder).count()
