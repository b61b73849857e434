"""Repeated passages inside otherwise different texts, removed from all but one of them.

Paragraphs are compared first.  Lines and blocks of lines that share a MinHash value of their five-word
shingles meet in a join, the exact Jaccard similarity of each meeting decides, equal and linked
paragraphs form a cluster, and only the first text of a cluster keeps its paragraph.

A passage may also start and end inside a paragraph.  So in what is left, every run of ``LEAST_WORDS`` words (a
window) counts: a text loses each window that an earlier text has, and neighbouring windows are
one passage.  This holds for any content, also for one phrase repeated over and over.

Most windows occur once and need not be compared.  Each window names the smallest hash among the shorter
runs of words inside it.  Equal windows name the same one and neighbours mostly share it, so
only the few named hashes are counted, and only windows whose hash occurs again are looked up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from cronica.llm.links import carried, linked_within, unpacked
from cronica.llm.words import HashFilter, Words, bitmap, line_starts, marked, mixed, runs_of, slices, words_of
from cronica.operators.graph import groups
from cronica.session import ship_package, stored

SHINGLE = 5
SIMILAR = 0.8
RECALL = 0.99
# Words a repeated passage needs to be removed.
LEAST_WORDS = 40
# Bits of the bitmap that keeps rows which surely have no partner out of a join.
MARK_BITS = 24
PASSAGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def tuned_bands(similar: float = SIMILAR, recall: float = RECALL) -> tuple[int, int]:
    """(bands, rows): the fewest hashes with which pairs at the threshold meet with the wished recall.

    With fewer than three rows, long paragraphs that have little in common would meet too often.
    """
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log(1 - similar**rows))
    return min(((bands(r), r) for r in range(3, 9)), key=lambda x: (x[0] * x[1], x[0]))


BANDS, ROWS = tuned_bands()


class Windows:
    """Every run of ``least`` words that lies inside one text: its first word, its content and the hash it names."""

    def __init__(self, words: Words, least: int) -> None:
        part = (least + 1) // 2
        parts = runs_of(words.hashes, part)
        n = max(len(words.hashes) - least + 1, 0)
        named, width = parts, 1
        while width < least - part + 1:
            step = min(width, least - part + 1 - width)
            named, width = np.minimum(named[:-step], named[step:]), width + step
        self.first = np.flatnonzero(words.rows[:n] == words.rows[len(words.rows) - n:])
        self.rows = words.rows[self.first]
        self.content = mixed(parts[self.first] * np.uint64(3) + parts[self.first + least - part])
        self.named = named[self.first]

    def names(self) -> np.ndarray:
        """The named hashes, once for neighbouring windows of a text that name the same."""
        new = np.ones(len(self.named), bool)
        new[1:] = (self.named[1:] != self.named[:-1]) | (self.rows[1:] != self.rows[:-1])
        return self.named[new]


class Paragraphs:
    """Lines, and blocks of lines without an empty one between, of at least ``least`` words; each a range of words.

    Lines are compared with lines and blocks with blocks, as a block is often similar to its own longest line.
    """

    def __init__(self, texts: pa.Array, words: Words, least: int) -> None:
        found = []
        for kind, starts in enumerate(line_starts(texts, words)):
            ends = np.append(starts[1:], len(words.hashes))[:len(starts)]
            found.append(np.stack([starts, ends, np.full(len(starts), kind)])[:, ends - starts >= max(least, SHINGLE)])
        self.first, self.last, kinds = np.concatenate(found, 1)
        self.kinds = kinds.astype(np.uint64)
        self.rows = words.rows[self.first]
        self.shingles = runs_of(words.hashes, SHINGLE)

    def keys(self) -> np.ndarray:
        """One key per band and paragraph."""
        keys = np.zeros((BANDS, len(self.first)), np.uint64)
        if len(self.first):
            # Shingles start inside the paragraph and end inside it.
            edges = np.stack([self.first, self.last - SHINGLE + 1], 1).ravel()
            for band in range(BANDS):
                for row in range(ROWS):
                    factor = np.uint64((band * ROWS + row) * 0x9E3779B97F4A7C16 % 2**64 | 1)
                    values = np.append(self.shingles * factor, np.uint64(0))
                    keys[band] = mixed(keys[band] + np.minimum.reduceat(values, edges)[::2] + self.kinds + np.uint64(2 * band + 1))
        return keys


def _jaccard(items: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all items whose shingle sets (sorted, without repeats) are similar enough.

    Similar sets share one of their few rarest shingles, so only items that do are compared; a
    shingle that all of them have costs nothing.
    """
    sets, sharing = [frozenset(x.tolist()) for x in items], defaultdict(list)
    values, places, counts = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(items)), [len(x) for x in items])
    ordered = values[places[np.lexsort((places, counts[places], owners))]]
    starts = np.cumsum([0, *map(len, items)])
    rarest = [ordered[a:a + len(s) - math.ceil(SIMILAR * len(s)) + 1].tolist() for a, s in zip(starts, sets)]
    for i, own in enumerate(rarest):
        for x in own:
            sharing[x].append(i)
    links, unseen = [], set(range(len(sets)))
    while unseen:
        first = unseen.pop()
        front = [first]
        while front:
            i = front.pop()
            tried = set()  # others that share several rare shingles with i are compared once
            for x in rarest[i]:
                sharing[x] = [j for j in sharing[x] if j in unseen]
                for j in sharing[x]:
                    if j in tried:
                        continue
                    tried.add(j)
                    both = len(sets[i] & sets[j])
                    if both >= SIMILAR * (len(sets[i]) + len(sets[j]) - both):
                        links.append((first, j))
                        unseen.remove(j)
                        front.append(j)
    return links


def _lists(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One Arrow list of values[start:end] per range."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = values[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(taken))


def _contents(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range of words, equal for equal words in the same order."""
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
    values = mixed(hashes[places + np.repeat(starts, sizes)] + places.astype(np.uint64) * np.uint64(5))
    return np.add.reduceat(values, offsets) if len(starts) else np.zeros(0, np.uint64)


def _suspects(texts: DataFrame, least: int) -> DataFrame:
    """What may have a partner in another text: runs of neighbouring windows, and paragraphs (with ``content``)."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = words_of(batch.column(0))
            keys = np.concatenate([Windows(words, least).names(), Paragraphs(batch.column(0), words, least).keys().ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    shared = texts.select("text").mapInArrow(named, "key bigint").groupBy("key").count().where("count > 1")
    known = texts.sparkSession.sparkContext.broadcast(HashFilter.of(shared, "key", 28))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = words_of(batch.column(1))
            windows = Windows(words, least)
            found = np.flatnonzero(known.value.may_hold(windows.named))
            first, rows = windows.first[found], windows.rows[found]
            new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1] + 1) | (rows[1:] != rows[:-1])])[:len(found)])
            ends = np.append(new[1:], len(found))[:len(new)]
            low = np.searchsorted(words.rows, rows[new])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows[new])), pa.array((first[new] - low).astype(np.int32)),
                _lists(windows.content[found].view(np.int64), new, ends),
                *(pa.nulls(len(new), t) for t in (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary())),
            ], names)
            p = Paragraphs(batch.column(1), words, least)
            keys, short = p.keys(), p.shingles.astype(np.uint32)
            found = np.flatnonzero(known.value.may_hold(keys).any(0))
            first, last, low = p.first[found], p.last[found], np.searchsorted(words.rows, p.rows[found])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(p.rows[found])), pa.array((first - low).astype(np.int32)),
                pa.nulls(len(found), pa.list_(pa.int64())), pa.array((last - low).astype(np.int32)),
                pa.array((_contents(words.hashes, first, last) + p.kinds[found]).view(np.int64)),
                _lists(keys[:, found].T.ravel().view(np.int64), np.arange(len(found)) * BANDS, np.arange(1, len(found) + 1) * BANDS),
                pa.array([short[a:b].tobytes() for a, b in zip(first, last - SHINGLE + 1)], pa.binary()),
            ], names)

    names = ["doc", "first", "windows", "last", "content", "keys", "shingles"]
    return texts.select("doc", "text").mapInArrow(located, texts.select("doc").schema.add("first", IntegerType()).add("windows", ArrayType(LongType()))
                                                  .add("last", IntegerType()).add("content", LongType()).add("keys", ArrayType(LongType()))
                                                  .add("shingles", BinaryType()))


def _copies(placed: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """(n, first, last, kept): paragraphs equal or similar to one of an earlier text, which keeps its own.

    ``placed`` has (n, first, last, content), ``paragraphs`` what is compared: (content, keys, shingles).
    """
    # Equal paragraphs are one item, and items that share no key with another need not be compared.
    keys = paragraphs.select("content", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low <> high")
    known = stored(bitmap(shared, "key", MARK_BITS), "shared-keys")
    near = marked(keys, "key", known, MARK_BITS).where("marked").select("content").distinct()
    near = stored(near, "near")  # its size is known then, and a small one is not met in a shuffle
    items = (paragraphs.join(near, "content", "left_semi").groupBy("content")
             .agg(F.first("keys").alias("keys"), F.first("shingles").alias("shingles"))
             .select(F.explode("keys").alias("key"), F.struct(F.col("content").alias("id"), "shingles").alias("item")))
    items = marked(items, "key", known, MARK_BITS).where("marked").drop("marked")

    def similar(items: list[dict]) -> list[tuple[int, int]]:
        return _jaccard([np.unique(np.frombuffer(x["shingles"], np.uint32)) for x in items])

    roots = groups(linked_within(items, "key", similar))
    placed = (placed.join(roots.withColumnRenamed("id", "content"), "content", "left")
              .withColumn("root", F.coalesce("root", "content")))
    kept = placed.groupBy("root").agg(F.min("n").alias("kept"), F.max("n").alias("other")).where("kept <> other")
    return placed.join(kept.drop("other"), "root").where("n <> kept").select("n", "first", "last", "kept")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges that overlap or touch as one passage."""
    for batch in batches:
        lists = batch.column(1)
        ranges, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
        base = np.repeat(np.arange(len(sizes)) << 32, sizes)
        first, last = (base + ranges.field(c).to_numpy() for c in ("first", "last"))
        order = np.argsort(first)
        first, reach = first[order], np.maximum.accumulate(last[order])
        new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]])[:len(first)])
        ends = np.append(new[1:], len(first))[:len(new)] - 1
        offsets = np.searchsorted(first[new] >> 32, np.arange(len(sizes) + 1))
        places = [pa.array((x & (2**32 - 1)).astype(np.int32)) for x in (first[new], reach[ends])]
        passages = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(places, ["first", "last"]))
        yield pa.RecordBatch.from_arrays([batch.column(0), passages], ["n", "passages"])


def _without(text: str, passages: list[dict]) -> str:
    """The text without these ranges of words."""
    words = words_of(pa.array([text]))
    data, at, left = text.encode("utf-8", "surrogatepass"), 0, []
    for p in passages:
        left.append(data[at:words.starts[p["first"]]])
        at = words.starts[p["last"]] if p["last"] < len(words.starts) else len(data)
    return b"".join([*left, data[at:]]).decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Every row of ``docs`` with passages removed that an earlier text (by ``key``) already has.

    Adds n_removed (words) and repeats_of (keys of the texts that keep the passages, sorted);
    columns of ``docs`` with these names are replaced.  A passage counts from ``least`` words on;
    what repeats within a single text only is left alone.

    No row is dropped: a text that consists of repeats becomes empty.  Null texts stay null and
    empty ones empty.  Rows equal in key and text are one text, and all keep what it keeps; rows
    with equal or null keys but different texts are different texts.
    """
    ship_package(docs.sparkSession)
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("mark"))
    texts = docs.where(F.length(text) > 0).select(doc.alias("doc"), F.col(text).alias("text"))
    suspects = stored(_suspects(texts, least), "suspects")
    # Texts are numbered in their order, so that the many windows carry a number only.
    numbers = stored(suspects.select("doc").distinct().orderBy("doc").withColumn("n", F.monotonically_increasing_id()), "numbers")
    paragraphs = suspects.where("content is not null")
    placed = paragraphs.select("doc", "first", "last", "content").join(numbers, "doc").drop("doc")
    copies = stored(_copies(placed, paragraphs.select("content", "keys", "shingles")), "copies")
    # Windows inside paragraphs that go are not compared any more.
    gone = copies.groupBy("n").agg(F.collect_set(F.struct("first", "last")).alias("gone"))
    at = F.col("first") + F.col("i")
    inside = F.exists("gone", lambda g: (g["first"] <= at) & (at + least <= g["last"]))
    windows = (suspects.where("windows is not null").select("doc", "first", "windows").join(numbers, "doc").join(gone, "n", "left")
               .select("n", "first", "gone", F.posexplode("windows").alias("i", "window"))
               .where(~F.coalesce(inside, F.lit(False))).select("n", at.alias("first"), "window"))
    kept = windows.groupBy("window").agg(F.min("n").alias("kept"), F.max("n").alias("other")).where("kept <> other")
    repeats = (windows.join(kept.drop("other"), "window").where("n <> kept")
               .select("n", "first", (F.col("first") + least).alias("last"), "kept")
               .union(copies))
    repeats = stored(repeats, "repeats")
    ranges = (repeats.groupBy("n").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
              .mapInArrow(_merged, repeats.select("n").schema.add("passages", from_arrow_type(PASSAGES))))
    kind = docs.schema[key].dataType
    names = (repeats.select("n", "kept").distinct().join(numbers.select(F.col("n").alias("kept"), "doc"), "kept")
             .groupBy("n").agg(F.collect_set(F.struct("doc.key")).alias("of"))
             .select("n", F.array_sort(F.col("of.key")).alias("repeats_of")))
    passages = stored(ranges.join(names, "n").join(numbers, "n").select("doc", "passages", "repeats_of"), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [_without(t.as_py(), p.as_py()) if p.is_valid else t.as_py() for t, p in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(new, pa.string()), *batch.columns[2:]],
                                             ["row", "text", "passages", "repeats_of"])

    added = {"n_removed", "repeats_of"}
    others = [c for c in docs.columns if c != text and c not in added]
    rows = docs.select(carried(others).alias("row"), F.col(text).alias("text"), doc.alias("id"))
    # Texts that surely stay as they are take no part in the join.
    known = bitmap(passages.select(F.xxhash64("doc").alias("mark")), "mark", MARK_BITS)
    rows = marked(rows.withColumn("mark", F.xxhash64("id")), "mark", known, MARK_BITS)
    found = (rows.where("marked").join(passages, F.col("id") == F.col("doc"), "left")
             .select("row", "text", "passages", "repeats_of"))
    result = found.mapInArrow(cut, found.schema).union(rows.where(~F.col("marked")).select(
        "row", "text", *(F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("passages", "repeats_of"))))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    values = unpacked("row", others) | {text: F.col("text").alias(text)}
    return result.select(*(values[c] for c in docs.columns if c not in added), F.coalesce(removed, F.lit(0).cast("long")).alias("n_removed"),
                         F.coalesce("repeats_of", F.array().cast(ArrayType(kind))).alias("repeats_of"))
