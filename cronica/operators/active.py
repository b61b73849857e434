"""How many different addresses had incidents in any range of days, from one small summary per day.

A summary is a sketch of the day's addresses.  Sketches of several days can be merged, and an address
that occurs on many of them still counts once.  So a range of days is answered from the kept summaries
without reading an incident, and new incidents change only the summaries of their own days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.sources import bucketed

SUMMARIES = "fecha date, addresses binary"
# The standard error of an estimate is 1.04 / sqrt(2**SKETCH_BITS), here 0.8 %.
SKETCH_BITS = 14


def summarize(spark: SparkSession, table: str, addressed: DataFrame) -> None:
    """Adds incidents (``fecha``, ``direccion_completa``) to the kept summaries of their days.

    Adding an incident again changes nothing.  Incidents without a date are left out.
    """
    news = (addressed.where(F.col("fecha").isNotNull()).groupBy("fecha")
            .agg(F.hll_sketch_agg("direccion_completa", F.lit(SKETCH_BITS)).alias("addresses")))

    def changed(current: DataFrame) -> DataFrame:
        return (current.join(news.select("fecha"), "fecha", "left_semi").union(news)
                .groupBy("fecha").agg(F.hll_union_agg("addresses").alias("addresses")))

    bucketed.merge(spark, table, SUMMARIES, addressed.where(F.col("fecha").isNotNull()).select("fecha"), changed)


def between(spark: SparkSession, table: str, first: date, last: date) -> int:
    """Estimated number of different addresses from one day to another, both included."""
    days = bucketed.read_current(spark, table, SUMMARIES).where(F.col("fecha").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("addresses"))).first()[0] or 0


def active_addresses(spark: SparkSession, table: str, days: int = 30) -> DataFrame:
    """(fecha, n_est) for every summarized day: different addresses on it and the ``days`` - 1 days before."""
    kept = bucketed.read_current(spark, table, SUMMARIES)
    # Neighbouring days share a task, so most of their sketches are merged before the exchange.
    reached = (kept.repartitionByRange("fecha")
               .select(F.explode(F.sequence("fecha", F.date_add("fecha", days - 1))).alias("fecha"), "addresses"))
    merged = reached.groupBy("fecha").agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("n_est"))
    return merged.join(kept.select("fecha"), "fecha", "left_semi")
