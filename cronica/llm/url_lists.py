"""Captures judged by the address lists that held when they were fetched.

A list changes over time: an entry is added, taken off, added again.  Its dated changes become intervals
in which the pattern is listed, and each capture is joined with the intervals around its
fetch time.  The join runs per pattern and month, so a host with a third of all captures is split by
time, and no capture meets the whole history of its host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """(list, pattern, since, until) in which a pattern is listed, from dated changes (list, pattern, listed, since).

    The last known state holds on (``until`` is null).  Of changes at the same time, listing wins.
    Changes without a pattern, state or date are left out.
    """
    known = (changes.where("pattern is not null and listed is not null and since is not null")
             .groupBy("list", F.lower("pattern").alias("pattern"), "since").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("since")
    return known.withColumn("until", F.lead("since").over(order)).where("listed").drop("listed")


def judged(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Every capture with blocked and entries: the (list, pattern) pairs in force at its fetch time, sorted.

    A pattern is a domain, which covers its subdomains, or a host with a path (``example.org/ads/new``), which
    covers that page and all below it.  Captures without a readable address or without a time match nothing;
    repeated captures stay repeated; columns called blocked or entries are replaced.
    """
    visits = captures.select(F.col(url).alias("url"), F.col(fetched).alias("at")).where(
        "url is not null and at is not null").distinct()
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(F.lower(F.try_parse_url("url", F.lit("PATH"))), "/")
    # Every leading part of the path, with and without the slash after it.
    paths = F.flatten(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array(
        F.when(i > 1, F.concat(host, F.array_join(F.slice(parts, 1, i), "/"))),
        F.when(i < F.size(parts), F.concat(host, F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))))
    patterns = F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))
    keyed = (visits.where(host.isNotNull())
             .select("url", "at", F.explode(F.array_distinct(F.array_compact(patterns))).alias("pattern"))
             .withColumn("month", F.trunc("at", "month")))
    last = F.lit(visits.agg(F.max("at")).first()[0]).cast("timestamp")
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.coalesce("until", F.greatest(last, "since")), "month"),
                        F.expr("interval 1 month"))
    listed = intervals(changes).withColumn("month", F.explode(months))
    found = (keyed.join(listed, ["pattern", "month"]).where("at >= since and (until is null or at < until)")
             .groupBy(F.col("url").alias("hit_url"), F.col("at").alias("hit_at"))
             .agg(F.array_sort(F.collect_set(F.struct("list", "pattern"))).alias("hit_entries")))
    row = captures.select(F.struct(*(c for c in captures.columns if c not in ("blocked", "entries"))).alias("row"),
                          F.col(url).alias("url"), F.col(fetched).alias("at"))
    return (row.join(found, (F.col("url") == F.col("hit_url")) & (F.col("at") == F.col("hit_at")), "left")
            .select("row.*", F.col("hit_url").isNotNull().alias("blocked"),
                    F.coalesce("hit_entries", F.array().cast(found.schema["hit_entries"].dataType)).alias("entries")))
