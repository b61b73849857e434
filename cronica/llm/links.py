"""Links between similar items, found within shared keys.

A key may be shared by a very large set of items.  Such a set is cut into blocks, every pair of
blocks is searched by one task, and a search returns at most one link per item: enough to know
which items belong together, without writing out every similar pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.operators.graph import groups
from cronica.session import ship_package, stored

__all__ = ["carried", "groups", "linked_within", "spread", "unpacked"]

BLOCK = 1000


def carried(columns: list[str]) -> Column:
    """Columns as one struct that passes through Python; its fields are numbered, so no name can clash."""
    return F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(columns)))


def unpacked(row: str, columns: list[str]) -> dict[str, Column]:
    """The columns inside such a struct, by name."""
    return {c: F.col(row)[f"c{i}"].alias(c) for i, c in enumerate(columns)}


def linked_within(members: DataFrame, key: str, search: Callable[[list], list[tuple[int, int]]],
                  block: int = BLOCK) -> DataFrame:
    """Links (a, b) between items that share a key.

    ``members`` has the key and a struct ``item`` whose field ``id`` (bigint) names the item; the
    same item may appear often.  ``search`` gets a list of items as dictionaries and returns
    index pairs that connect all those it finds similar.
    """
    ship_package(members.sparkSession)
    shared = (members.groupBy(key).agg(F.count("*").alias("n"), F.min("item.id").alias("low"),
                                       F.max("item.id").alias("high"))
              .where("low <> high").select(key, F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    shared = stored(shared, "shared")  # its size is known then, and items only move for it if it is large
    home = F.pmod(F.xxhash64("item.id"), F.col("blocks")).cast("int")
    pairs = (members.join(shared, key)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy(key, F.least(home, "other").alias("left"), F.greatest(home, "other").alias("right"))
             .agg(F.collect_set("item").alias("items")).where(F.size("items") > 1).select("items"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for items in batch.column(0):
                items = items.as_py()
                for i, j in search(items):
                    a.append(items[i]["id"])
                    b.append(items[j]["id"])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return pairs.mapInArrow(found, "a bigint, b bigint").where("a <> b").distinct()


def spread(n: int, near: Callable[[int, list[int]], list[int]]) -> list[tuple[int, int]]:
    """Links from the first item of each group of connected items to its other items.

    ``near(i, rest)`` lists those of ``rest`` that are similar to item i.  Found items leave the
    rest at once, so a large group of alike items takes few comparisons.
    """
    rest, links = list(range(n)), []
    while rest:
        first, *rest = rest
        front = [first]
        while front and rest:
            hits = near(front.pop(), rest)
            if hits:
                links += [(first, j) for j in hits]
                front += hits
                gone = set(hits)
                rest = [j for j in rest if j not in gone]
    return links
