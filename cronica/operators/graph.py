"""Groups of items that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cronica.session import stored


def groups(links: DataFrame) -> DataFrame:
    """(id, root) of every item with a link; items have the same root exactly if links connect them.

    Each round lets every item point to one neighbour, the smallest in a random order drawn for
    that round, and goes on with the links between the items pointed to.  Their number falls by a
    constant factor a round, whatever the shape of the groups, and each round is stored.
    """
    edges, steps, turn = stored(links.select("a", "b").where("a <> b"), "links"), [], 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.xxhash64(c, F.lit(turn))
        nearest = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        step = stored(nearest.select(F.col("a").alias("id"), F.when(
            order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("root")), "groups")
        steps.append(step)
        ends = [step.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").where("a_root <> b_root")
                       .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                       .distinct(), "links")
        if edges.isEmpty():
            break
    result = steps[0]
    for step in steps[1:]:
        result = (result.join(step.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left")
                  .select("id", F.coalesce("next", "root").alias("root")))
    return result
