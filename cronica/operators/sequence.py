"""Previous-row lookups per key that stay balanced when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task.  Here
the rows are range-partitioned on (key, order), so a hot key is cut into sorted chunks that
land in different tasks; ``lag`` runs within each (chunk, key), and the first row of each
chunk takes the last row of the same key from the nearest earlier chunk.  The fix-up works
on one summary row per (chunk, key), a table no larger than keys + chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import checkpointed


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], partitions: int | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each of ``cols``: the value in the previous row of the same key.

    Rows of a key are ordered by ``order`` (which must make the order total); the first row of
    each key gets NULLs.  ``has_previous`` tells a real NULL value from a missing row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: range borders are sampled, and both uses below must see the same chunks.
    chunked = checkpointed(df.repartitionByRange(n, key, *order).withColumn("__chunk", F.spark_partition_id()))
    within = Window.partitionBy("__chunk", key).orderBy(*order)
    lagged = chunked.select("*", F.row_number().over(within).alias("__rn"),
                            *[F.lag(c).over(within).alias(prefix + c) for c in cols])
    lasts = (chunked.groupBy("__chunk", key)
             .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last")))
    earlier = Window.partitionBy(key).orderBy("__chunk")
    carried = lasts.select("__chunk", key, F.lag("__last").over(earlier).alias("__carry"))
    inner = lagged.where(F.col("__rn") > 1).withColumn("has_previous", F.lit(True))
    firsts = (lagged.where(F.col("__rn") == 1).join(carried, ["__chunk", key], "left")
              .select(*[F.col(c) for c in lagged.columns if not c.startswith(prefix)],
                      *[F.col(f"__carry.{c}").alias(prefix + c) for c in cols],
                      F.col("__carry").isNotNull().alias("has_previous")))
    return inner.unionByName(firsts).drop("__chunk", "__rn")


def key_ranges(df: DataFrame, key: str, n: int, accuracy: int = 10_000) -> list:
    """Filters that cut ``df`` into about ``n`` batches of similar size by ranges of ``key``.

    Boundaries come from one approximate-quantile pass; range filters are pushed into the
    Parquet scan, so each batch reads only the row groups its range can hold.
    """
    if n <= 1:
        return [F.lit(True)]
    probabilities = [i / n for i in range(1, n)]
    cuts = df.agg(F.percentile_approx(key, probabilities, accuracy)).first()[0] or []
    cuts = sorted(set(cuts))
    bounds = [None, *cuts, None]
    filters = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(key) < F.lit(hi))
        filters.append(cond)
    return filters
