"""Benchmark passages inside training texts, found by winnowing.

A shared passage counts from ``WINDOW`` words on (or a whole item, if that is shorter).  Winnowing
keeps, of every ``WINDOW`` consecutive words, the smallest hash among the k-word runs inside.
Two texts that share such a window keep the same hash there, so joining the kept hashes misses
nothing.  The texts and items that meet in the join are then compared word by word, which
extends every hit to all words that shared windows cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from cronica.llm.words import LOWER, HashFilter, mixed, runs_of, words_of
from cronica.session import ship_package

WINDOW = 13
RUN = 8
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# A text is contaminated from one hit word in so many.
SHARE = 20


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters as UTF-8, with A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))


def _kept(texts: pa.Array, short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and length of what the hash stands for: windows of ``WINDOW`` words, winnowed,
    and every run of the ``short`` lengths, which are needed to meet items shorter than a window."""
    found = words_of(texts)
    runs = runs_of(found.hashes, RUN)
    n = max(len(found.hashes) - WINDOW + 1, 0)
    smallest = runs[:n].copy()
    for i in range(1, WINDOW - RUN + 1):
        np.minimum(smallest, runs[i:i + n], out=smallest)
    rows, hashes, lengths = [], [], []
    for k, values in [(WINDOW, smallest), *((k, mixed(runs_of(found.hashes, k) + np.uint64(k))) for k in short)]:
        whole = found.rows[:len(values)] == found.rows[k - 1:k - 1 + len(values)]
        rows.append(found.rows[:len(values)][whole])
        hashes.append(values[whole])
        lengths.append(np.full(len(rows[-1]), k, np.int32))
    return np.concatenate(rows), np.concatenate(hashes), np.concatenate(lengths)


def _item_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes, lengths = _kept(batch.column(1), list(range(1, WINDOW)))
        sizes = np.bincount(words_of(batch.column(1)).rows, minlength=len(batch))
        own = lengths == np.minimum(sizes[rows], WINDOW)  # a short item is met by all its words at once
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows[own])), pa.array(hashes[own].view(np.int64)),
             pa.array(lengths[own])], ["item", "hash", "length"])


def _hits(text: str | None, items: list[dict]) -> tuple[int, int, list]:
    """Number of words, of words inside shared windows, and the items (sorted) whose windows occur."""
    parts, windows = words(text), {}
    for item in items:
        own = words(item["text"])
        k = min(len(own), WINDOW)
        for window in zip(*(own[i:] for i in range(k))):
            windows.setdefault(k, {}).setdefault(window, set()).add(item["id"])
    hit, met = np.zeros(len(parts), bool), set()
    for k, table in windows.items():
        for i, window in enumerate(zip(*(parts[j:] for j in range(k)))):
            if window in table:
                hit[i:i + k] = True
                met |= table[window]
    return len(parts), int(hit.sum()), sorted(met, key=lambda x: (x is None, x))


def flagged(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
            item: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with what it shares with the benchmark ``items``.

    Adds n_words, n_hit (words inside shared windows), items (ids with shared windows, sorted) and
    contaminated (at least one hit word, and one in ``SHARE``); columns of ``docs`` with these
    names are replaced.  ``keep`` names the columns of ``docs`` to return, by default all.

    A null or empty text has no words and is clean; so is every text if there are no items.  An
    item without words occurs nowhere.  Rows with equal or null keys are judged each by its own
    text; items with equal ids count as one.
    """
    ship_package(docs.sparkSession)
    marks = (items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
             .mapInArrow(_item_hashes, f"item {items.schema[item].dataType.simpleString()}, hash bigint, length int")
             .distinct())
    short = [r[0] for r in marks.select("length").where(F.col("length") < WINDOW).distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(HashFilter.of(marks, "hash"))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, _ = _kept(batch.column(1), short)
            maybe = known.value.may_hold(hashes)
            pairs = np.unique(np.stack([rows[maybe].astype(np.uint64), hashes[maybe]]), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(pairs[0].astype(np.int64))),
                                              pa.array(pairs[1].view(np.int64))], ["key", "hash"])

    kind = docs.schema[key].dataType.simpleString()
    source = items.select(F.col(item).alias("id"), F.col(item_text).alias("text"))
    met = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
           .mapInArrow(probed, f"key {kind}, hash bigint").join(marks, "hash").select("key", "item").distinct())
    suspects = (met.join(source, F.col("item").eqNullSafe(F.col("id")))
                .groupBy("key").agg(F.collect_set(F.struct("id", "text")).alias("items")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hits(t.as_py(), i.as_py() or []) for t, i in zip(batch.column(1), batch.column(2))]
            n, hit, met = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(hit, pa.int64()),
                 pa.array(met, pa.list_(batch.schema.field(2).type.value_type.field("id").type)),
                 pa.array([h > 0 and SHARE * h >= w for w, h in zip(n, hit)], pa.bool_())],
                ["row", "n_words", "n_hit", "items", "contaminated"])

    columns = keep or docs.columns
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"), F.col(key).alias("id"))
    schema = (rows.select("row").schema.add("n_words", LongType()).add("n_hit", LongType())
              .add("items", suspects.select("items.id").schema[0].dataType).add("contaminated", BooleanType()))
    added = ["n_words", "n_hit", "items", "contaminated"]
    return (rows.join(suspects, F.col("id").eqNullSafe(F.col("key")), "left").select("row", "text", "items")
            .mapInArrow(compared, schema)
            .select(*(F.col("row")[c].alias(c) for c in columns if c not in added), *added))
