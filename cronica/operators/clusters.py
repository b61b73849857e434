"""Density clusters of located incidents, whatever their shape.

Positions are points in space, so that distances hold everywhere on the globe, and fall into cubes in which all points
are neighbours.  A cube with enough incidents therefore has only cores, without a single comparison, and the
cores of a cube always share a cluster.  What is left to find are the neighbours of the few points
in sparse cubes, and which cubes are linked.  Two cubes are linked by any two of their cores that are
neighbours.  The outermost cores of both mostly show it; only cubes that are still apart after
that are compared point by point, in blocks that many tasks share.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.operators.graph import groups
from cronica.session import stored

EARTH = 6_371_000.0
AXES = ("x", "y", "z")
# Bits of one axis in the number of a cube; its middle is the centre of the earth.
AXIS_BITS = 20
# Points of one cube that are compared with as many of another by one task.
BLOCK = 2000


def _cube(side: float) -> Column:
    at = [F.floor(F.col(a) / side) + (1 << AXIS_BITS - 1) for a in AXES]
    return F.shiftleft(at[0], 2 * AXIS_BITS) + F.shiftleft(at[1], AXIS_BITS) + at[2]


def _within(a: Column | str, b: Column | str, reach: float) -> Column:
    """Whether two positions are at most ``reach`` apart in a straight line."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return sum((a[i] - b[i]) * (a[i] - b[i]) for i in AXES) <= reach * reach


def _linked_cubes(cores: DataFrame, near: DataFrame, reach: float) -> DataFrame:
    """(id, root) of all cubes that neighbouring cores link to others; ``cores`` has (cube, at)."""
    outermost = [pick("at", F.col("at")[a]) for a in AXES for pick in (F.min_by, F.max_by)]
    sides = F.struct(*(pick(F.col("at")[a]).alias(f"{name}_{a}") for a in AXES for name, pick in (("low", F.min), ("high", F.max))))
    cubes = stored(cores.groupBy("cube").agg(F.array(*outermost).alias("ends"), sides.alias("box"),
                                             F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "core-cubes")
    a, b = (cubes.select(*(F.col(c).alias(f"{c}_{side}") for c in cubes.columns)) for side in "ab")
    met = F.exists("ends_a", lambda p: F.exists("ends_b", lambda q: _within(p, q, reach)))
    pairs = stored(near.where("cube < other").select(F.col("cube").alias("cube_a"), F.col("other").alias("cube_b"))
                   .join(a, "cube_a").join(b, "cube_b").withColumn("met", met).drop("ends_a", "ends_b"), "cube-pairs")
    links = pairs.where("met").select(F.col("cube_a").alias("a"), F.col("cube_b").alias("b"))
    roots = groups(links)
    root_a, root_b = (roots.select(F.col("id").alias(f"cube_{s}"), F.col("root").alias(f"root_{s}")) for s in "ab")
    apart = (pairs.where("not met").join(root_a, "cube_a", "left").join(root_b, "cube_b", "left")
             .where(F.coalesce("root_a", "cube_a") != F.coalesce("root_b", "cube_b")))

    def facing(own: str, other: str) -> DataFrame:
        """Cores of one cube that are in reach of the other's box, dealt into blocks."""
        gap = [F.greatest(F.col(f"box_{other}")[f"low_{i}"] - F.col("at")[i], F.col("at")[i] - F.col(f"box_{other}")[f"high_{i}"],
                          F.lit(0.0)) for i in AXES]
        return (apart.join(cores.select(F.col("cube").alias(f"cube_{own}"), "at"), f"cube_{own}")
                .where(sum(g * g for g in gap) <= reach * reach)
                .select("cube_a", "cube_b", F.col("at").alias(f"at_{own}"),
                        F.pmod(F.xxhash64("at"), F.col(f"blocks_{own}")).cast("int").alias(f"block_{own}"),
                        F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1)).alias(f"block_{other}")))

    more = stored(facing("a", "b").join(facing("b", "a"), ["cube_a", "cube_b", "block_a", "block_b"])
                  .where(_within("at_a", "at_b", reach)).select(F.col("cube_a").alias("a"), F.col("cube_b").alias("b")).distinct(),
                  "cube-links")
    return roots if more.isEmpty() else groups(links.union(more))


def clusters(located: DataFrame, radius: float = 200.0, least: int = 5) -> DataFrame:
    """Every located incident (news_id, lat, lng) once, with ``es_nucleo`` and ``grupo``.

    Neighbours are incidents at most ``radius`` metres apart along the earth's surface, the incident itself
    included.  One with at least ``least`` neighbours is a core.  Neighbouring cores form a cluster, named by the smallest
    news_id of its cores.  Other incidents join the smallest-named cluster that has a core next to
    them, or none (NULL).  Rows with one news_id are copies.  ``radius`` is 25 metres or more.
    """
    if radius < 25:
        raise ValueError("the radius must be at least 25 metres")
    reach = 2 * EARTH * math.sin(radius / EARTH / 2)  # the same distance in a straight line
    side = reach / math.sqrt(3) * (1 - 1e-9)
    lat, lng = F.radians("lat"), F.radians("lng")
    at = {"x": EARTH * F.cos(lat) * F.cos(lng), "y": EARTH * F.cos(lat) * F.sin(lng), "z": EARTH * F.sin(lat)}
    incidents = located.select("news_id", "lat", "lng").distinct()
    spots = stored(incidents.groupBy("lat", "lng").agg(F.count("*").alias("n"), F.min("news_id").alias("spot"))
                   .select("*", *(c.alias(a) for a, c in at.items()))
                   .select("lat", "lng", "n", "spot", F.struct(*AXES).alias("at"), _cube(side).alias("cube")), "spots")

    cubes = stored(spots.groupBy("cube").agg(F.sum("n").alias("held")), "cubes")
    steps = [(x << 2 * AXIS_BITS) + (y << AXIS_BITS) + z for x, y, z in product(range(-2, 3), repeat=3)]
    near = stored(cubes.select("cube", F.explode(F.transform(F.array(*map(F.lit, steps)), lambda s: s + F.col("cube"))).alias("other"))
                  .join(cubes.select(F.col("cube").alias("other")), "other"), "near-cubes")

    def around(few: DataFrame, others: DataFrame) -> DataFrame:
        """Neighbours among ``others`` of the points in sparse cubes."""
        others = others.withColumnsRenamed({"cube": "other", "at": "other_at"})
        return few.select("spot", "cube", "at").join(near, "cube").join(others, "other").where(_within("at", "other_at", reach))

    sparse = spots.join(cubes.where(F.col("held") < least), "cube")
    counted = around(sparse, spots.select("cube", "at", "n")).groupBy("spot").agg(F.sum("n").alias("around"))
    judged = stored(spots.join(counted, "spot", "left")
                    .withColumn("es_nucleo", F.coalesce(F.col("around") >= least, F.lit(True))), "judged-spots")

    cores = judged.where("es_nucleo").select("spot", "cube", "at")
    roots = _linked_cubes(cores.select("cube", "at"), near, reach).withColumnRenamed("id", "cube")
    rooted = cores.join(roots, "cube", "left").withColumn("root", F.coalesce("root", "cube"))
    named = stored(rooted.join(rooted.groupBy("root").agg(F.min("spot").alias("grupo")), "root")
                   .select("spot", "cube", "at", "grupo"), "named-cores")
    edge = (around(judged.where("not es_nucleo"), named.select("cube", "at", "grupo"))
            .groupBy("spot").agg(F.min("grupo").alias("grupo")))
    found = judged.join(named.select("spot", "grupo").union(edge), "spot", "left").select("lat", "lng", "es_nucleo", "grupo")
    return incidents.join(found, ["lat", "lng"]).select("news_id", "lat", "lng", "es_nucleo", "grupo")
