"""Tables kept up to date by key, in versions that share what did not change.

Rows lie in buckets by a hash of their key.  A version is a short list that names the folder of
each bucket.  A merge reads and writes only the buckets that its keys fall into, and its version takes over
all other folders from the one before.  Versions appear as a whole (see ``committed``), so a
reader never sees half a merge.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.sources.committed import AlreadyCommitted, latest_version, markers, publish

BUCKETS = 64


def _folders(spark: SparkSession, table: str, version: int | None) -> dict[int, str]:
    """Folder of every bucket that has rows in a version."""
    if version is None:
        return {}
    return {int(k): v for k, v in json.loads(markers(spark, table)[f"{version:010d}"]).items()}


def _read(spark: SparkSession, table: str, folders: dict[int, str], schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    paths = [f"{table.rstrip('/')}/data/{attempt}/bucket={k}" for k, attempt in sorted(folders.items())]
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of the newest version; empty before the first merge."""
    return _read(spark, table, _folders(spark, table, latest_version(spark, table)), schema)


def merge(spark: SparkSession, table: str, schema: str, keys: DataFrame, changed: Callable[[DataFrame], DataFrame],
          buckets: int = BUCKETS) -> int | None:
    """Brings the table up to date and returns the number of its newest version.

    ``keys`` has the key column alone.  ``changed`` gets the current rows of the buckets these keys fall into
    and returns the new rows, which replace those with the same key.  Without new rows no version
    is written.  If another merge comes first, this one starts again from the version that it left.
    A table must always be merged with the same number of ``buckets``.
    """
    key = keys.columns[0]

    def bucket() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    touched = {r[0] for r in keys.select(bucket()).distinct().collect()}  # at most one row per bucket
    while True:
        version = latest_version(spark, table)
        folders = _folders(spark, table, version)
        current = _read(spark, table, {k: v for k, v in folders.items() if k in touched}, schema)
        attempt = uuid.uuid4().hex
        news = f"{table.rstrip('/')}/news/{attempt}"
        changed(current).withColumn("bucket", bucket()).write.parquet(news)
        new = spark.read.parquet(news)
        written = {r[0] for r in new.select("bucket").distinct().collect()}
        if not written:
            return version
        stale = _read(spark, table, {k: v for k, v in folders.items() if k in written}, schema).withColumn("bucket", bucket())
        rows = stale.join(new.select(key), key, "left_anti").select(new.columns).union(new)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{table.rstrip('/')}/data/{attempt}")
        following = 0 if version is None else version + 1
        try:
            publish(spark, table, f"{following:010d}", json.dumps(folders | dict.fromkeys(written, attempt)))
            return following
        except AlreadyCommitted:
            continue
