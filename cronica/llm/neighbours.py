"""Nearest vectors by largest inner product, through a forest of sorted hash strings.

Each tree gives every vector a string of ``LENGTH`` characters.  A character is the corner, out of
all directions of a random rotation, that the vector points to most; close vectors share long prefixes.  A tree is
nothing but its strings in sorted order, where vectors with a common prefix stand side by side.

A search descends to the longest prefix in every tree and takes the vectors there.  Then it ascends in all
trees at once, one character at a time, and takes in more, until vectors as near as its ``k`` best finds
share the prefix in some tree with a mean chance of ``RECALL`` at least.  That chance follows from
their similarity alone, so the search goes deep where vectors crowd and stays high where they lie
apart; at the top of the trees it compares all vectors, which is exact.

The vectors are dealt into blocks with a forest each, and the queries into blocks too; every two blocks meet in
one task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import ship_package

TREES = 48
LENGTH = 4
RECALL = 0.9
# Directions of a rotation; with their opposites they fill one byte.
WIDTH = 128
# Numbers (vectors times dimensions) in a block: the most, and the fewest worth a task of their own.
BLOCK, SMALL = 1 << 22, 1 << 20


@lru_cache(2)
def _rotations(size: int) -> np.ndarray:
    """One random orthonormal basis per tree and character; vectors beyond ``WIDTH`` dimensions are projected."""
    rng = np.random.default_rng(size)
    bases = [np.linalg.qr(rng.standard_normal((size, size)))[0][:, :WIDTH] for _ in range(TREES * LENGTH)] if size <= 1024 else \
        [np.linalg.qr(rng.standard_normal((size, WIDTH)))[0] for _ in range(TREES * LENGTH)]
    return np.array(bases, np.float32)


@lru_cache(2)
def _chances(size: int) -> np.ndarray:
    """Chance that two vectors share a character, for similarities 0, 0.05, ... 1, from random pairs."""
    rng = np.random.default_rng(size)
    one, other = rng.standard_normal((2, 8000, min(size, WIDTH)), np.float32)
    own = _corners(one)
    return np.array([(own == _corners(s * one + np.sqrt(1 - s * s) * other)).mean() for s in np.linspace(0, 1, 21)])


def _corners(rotated: np.ndarray) -> np.ndarray:
    at = np.abs(rotated).argmax(1)
    return 2 * at + (np.take_along_axis(rotated, at[:, None], 1)[:, 0] > 0)


def _strings(points: np.ndarray) -> np.ndarray:
    """The hash string of every point in every tree, as one number with a byte per character."""
    strings = np.zeros((TREES, len(points)), np.int64)
    for i, basis in enumerate(_rotations(points.shape[1])):
        strings[i // LENGTH] = strings[i // LENGTH] << 8 | _corners(points.astype(np.float32) @ basis)
    return strings


class Forest:
    """Sorted hash strings of a block of vectors.

    ``longest`` is the greatest length of any vector that is searched; an added dimension brings all
    vectors to that length, and the nearest direction is then the one with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        self.vectors, self.longest = vectors, longest
        scaled = vectors / longest
        self.rough = scaled.astype(np.float32)
        rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
        strings = _strings(np.column_stack([scaled, rest]))
        self.order = strings.argsort(1)
        self.strings = np.take_along_axis(strings, self.order, 1)

    def nearest(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(places, scores) of at least the ``k`` best finds for each query, in no order; ties at the end are kept."""
        units = queries / np.linalg.norm(queries, axis=1)[:, None]
        strings = _strings(np.column_stack([units, np.zeros(len(units))]))
        found: list = [None] * len(queries)
        left = np.arange(len(queries))
        for length in range(LENGTH, 0, -1):
            bits = 8 * (LENGTH - length)
            low = strings[:, left] >> bits << bits
            ends = [[np.searchsorted(own, edge) for own, edge in zip(self.strings, edges)] for edges in (low, low + (1 << bits))]
            missed = []
            for i, first, last in zip(left, *(np.transpose(e) for e in ends)):
                best = None
                if (last - first).sum() >= k:
                    seen = np.zeros(len(self.vectors), bool)
                    for order, a, b in zip(self.order, first, last):
                        seen[order[a:b]] = True
                    best = self._best(queries[i], units[i], np.flatnonzero(seen), k, length)
                if best:
                    found[i] = best
                else:
                    missed.append(i)
            left = np.array(missed, int)
        for i in left:
            found[i] = self._best(queries[i], units[i], slice(None), k, 0)
        return found

    def _best(self, query: np.ndarray, unit: np.ndarray, places: np.ndarray | slice, k: int, length: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The best of these places with their exact scores; None if others are likely to be missing."""
        rough = self.rough[places] @ unit.astype(np.float32)
        if length:
            if len(rough) < k:
                return None
            chances = np.interp(np.partition(rough, -k)[-k:], np.linspace(0, 1, 21), _chances(self.vectors.shape[1] + 1)) ** length
            if 1 - ((1 - chances) ** TREES).mean() < RECALL:
                return None
        else:
            places = np.arange(len(rough))
        if len(rough) > k:  # single precision only tells which scores may be among the best
            places = places[rough >= np.partition(rough, -k)[-k] - 1e-7 * len(unit) - 1e-6]
        return places, (self.vectors[places] * query).sum(1)


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and not just zeros."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, asked: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest other rows of every row for which ``asked`` holds.

    Nearest first by inner product in double precision, ties by the smaller key.  Equal vectors are searched once,
    whatever their number.  Vectors that are null, all zero or hold null, infinite or undefined numbers take
    no part, and vectors of different length never meet.  Keys should be unique: rows that repeat a key
    are left out of that key's own result.  Other columns are not read; an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    # Two hashes name a vector, so that rows need not carry it around.
    rows = (vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), asked.alias("asked"), F.col(vector).alias("v"))
            .withColumn("name", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))))
    # No result needs more than k + 1 copies of one vector.
    first = F.row_number().over(Window.partitionBy("name").orderBy("id"))
    points = (rows.withColumn("copy", first).where(F.col("copy") <= k + 1).groupBy("name")
              .agg(F.first("v").alias("v"), F.array_sort(F.collect_list("id")).alias("ids")))
    queries = rows.where("asked").select("name", "v").groupBy("name").agg(F.first("v").alias("v"))

    shape = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))), F.sum(F.size("v")),
                     F.sum(F.when(F.col("asked"), F.size("v")))).first()
    longest = shape[0] or 1.0
    # Large blocks save exchanged rows, smaller ones keep all cores at work.
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-(shape[1] or 1) // BLOCK), min(tasks, -(-(shape[1] or 1) // SMALL)))
    askers = -(-(shape[2] or 1) // BLOCK)
    block = lambda n: F.pmod(F.col("name.a"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.select("name.a", "name.b", "v", "ids", F.size("v").alias("size"), block(blocks).alias("block"), each(askers).alias("askers"))
    right = queries.select("name.a", "name.b", "v", F.size("v").alias("size"), block(askers).alias("askers"), each(blocks).alias("block"))

    def searched(points: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list] = [[], [], [], []]
        if len(points) and len(queries):
            forest = Forest(_matrix(points["v"]), longest * (1 + 1e-12))
            ids = points["ids"].to_pylist()
            names = zip(queries["a"].to_pylist(), queries["b"].to_pylist())
            for (a, b), (places, scores) in zip(names, forest.nearest(_matrix(queries["v"]), k + 1)):
                best = sorted((-s, i) for p, s in zip(places.tolist(), scores.tolist()) for i in ids[p])[:k + 1]
                for column, values in zip(found, ([a] * len(best), [b] * len(best), [i for _, i in best], [-s for s, _ in best])):
                    column += values
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["a", "b", "id", "score"])

    keys = ["size", "block", "askers"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(searched, "a bigint, b bigint, id bigint, score double"))
    nearest_first = [F.desc("score"), F.asc("id")]
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("a", "b").orderBy(*nearest_first)))
            .where(F.col("place") <= k + 1).groupBy("a", "b").agg(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")).alias("best")))
    others = F.slice(F.filter(F.array_sort("best"), lambda x: x["id"] != F.col("query_id")), 1, k)
    return (rows.where("asked").select(F.col("id").alias("query_id"), "name.a", "name.b").join(best, ["a", "b"])
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.minus")).alias("score")))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
