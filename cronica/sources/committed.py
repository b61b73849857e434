"""Append-only tables made of committed batches.

Every attempt to write a batch gets a new folder.  The batch becomes visible when a small marker
file with the batch's name appears, which names that folder.  A marker is written under another
name first and then published as a whole, in a step that refuses a name which is taken.  Readers
follow the markers only.  So a job killed half-way leaves nothing that a reader could see and
nothing in the way of its next attempt, and of two commits under one name exactly one succeeds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


# Ending of a marker's file name; other files in its folder mean nothing.
SUFFIX = ".commit"


class AlreadyCommitted(RuntimeError):
    """Another commit under the same name came first."""


def _marker(table: str, name: str = "") -> str:
    return f"{table.rstrip('/')}/committed/{name}{SUFFIX if name else ''}".rstrip("/")


def markers(spark: SparkSession, table: str) -> dict[str, str]:
    """Content of every published marker by name."""
    fs, folder = _fs(spark, _marker(table))
    if not fs.exists(folder):
        return {}
    read = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    found = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(SUFFIX):
            stream = fs.open(status.getPath())
            found[name.removesuffix(SUFFIX)] = read(stream, "UTF-8")
            stream.close()
    return dict(sorted(found.items()))


def publish(spark: SparkSession, table: str, name: str, content: str) -> None:
    """Makes a marker visible with its whole content, or raises :class:`AlreadyCommitted`."""
    fs, draft = _fs(spark, f"{table.rstrip('/')}/drafts/{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(content.encode()))
    stream.close()
    _, marker = _fs(spark, _marker(table, name))
    fs.mkdirs(marker.getParent())
    jvm = spark.sparkContext._jvm
    if fs.getScheme() == "file":
        # A rename on a local disk replaces its target; a second link to the finished draft never does.
        try:
            os.link(draft.toUri().getPath(), marker.toUri().getPath())
        except FileExistsError:
            raise AlreadyCommitted(f"batch {name} of {table} is already committed") from None
        return
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, marker, how)
    except Exception:
        if fs.exists(marker):
            raise AlreadyCommitted(f"batch {name} of {table} is already committed") from None
        raise


def batches(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every committed batch by name."""
    return {name: f"{table.rstrip('/')}/data/{attempt}" for name, attempt in markers(spark, table).items()}


def commit_batch(spark: SparkSession, df: DataFrame, table: str, name: str | None = None) -> str:
    """Writes ``df`` as one new batch of the table, makes it visible and returns its folder."""
    attempt = uuid.uuid4().hex
    folder = f"{table.rstrip('/')}/data/{attempt}"
    df.write.mode("error").parquet(folder)
    publish(spark, table, name or attempt, attempt)
    return folder


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All committed batches of a table that has some."""
    return spark.read.parquet(*batches(spark, table).values())


def read_committed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed batches of the table (empty with ``schema`` when there are none)."""
    empty = spark.createDataFrame([], schema)
    folders = batches(spark, table).values()
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Number of the newest committed version of a versioned table, or None."""
    return max((int(name) for name in batches(spark, table) if name.isdigit()), default=None)


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(batches(spark, table)[f"{version:010d}"])


def commit_version(spark: SparkSession, df: DataFrame, table: str, version: int) -> str:
    return commit_batch(spark, df, table, name=f"{version:010d}")


def commit_once(spark: SparkSession, df: DataFrame, table: str, name: str) -> bool:
    """Commits ``df`` as batch ``name`` unless that batch is already committed.

    Used for replayable work such as a stream's micro-batch: a replay after a failure finds
    the batch committed and writes nothing.  Returns whether this call committed the batch.
    """
    if name in markers(spark, table):
        return False
    try:
        commit_batch(spark, df, table, name)
    except AlreadyCommitted:
        return False
    return True
