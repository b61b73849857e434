"""Structured Streaming versions of the feed, article and incident jobs.

Each stream reads stored tables as a file source (new files are new micro-batches), keeps
its progress in a checkpoint under the shared folder, and writes through ``foreachBatch``,
committing each micro-batch once under its id.  A batch replayed after a failure finds its
output committed and writes nothing, so outputs are exactly-once whatever the restarts.  The ``run_*`` functions
process everything available and stop (``availableNow``); the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.functions.dates import utc_date
from cronica.operators import articles as art
from cronica.operators import feed
from cronica.plans.article_jobs import current_articles, merge_articles
from cronica.session import fresh_path
from cronica.sources.committed import commit_once, latest_version, read_batches, read_version
from cronica.sources.tables import read_table, table_path


STREAM_DAILY_TYPE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS dia, upper(trim(tipo_delito)) AS tipo,
       count(DISTINCT news_id) AS cantidad
FROM incidents GROUP BY 1, 2
"""


def _source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a stored table; a table kept as one file streams from its folder.

    The file source watches folders, so a single-file table is read through its parent
    folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append", available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:010d}"


def run_feed_items(spark: SparkSession, source: str, out: str, checkpoint: str, site: str = "diario",
                   max_files: int | None = None, available_now: bool = True):
    """Streams feed pages into one table of items and rejects, partitioned by ``kind``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = feed.feed_records(batch, site)
        commit_once(batch.sparkSession, records, out, _batch_name(batch_id))
    return _run(_source(spark, source, max_files), handle, checkpoint, available_now=available_now)


def stream_feed_items(spark: SparkSession, tables: str) -> DataFrame:
    """Feed pages ingested as a stream into the items table."""
    out = fresh_path(spark, "stream_feed")
    run_feed_items(spark, table_path(tables, "feed_pages"), out, f"{out}/_checkpoint")
    return stream_items(spark, out)


def stream_items(spark: SparkSession, out: str) -> DataFrame:
    """Items written by :func:`run_feed_items` (rejects sit beside them with kind 'reject')."""
    records = read_batches(spark, out)
    return records.where(F.col("kind") == "item").select(*feed.ITEM_COLUMNS)


def run_crime_articles(spark: SparkSession, source: str, lexicon: DataFrame, places: DataFrame, out: str,
                       checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Streams page fetches through extraction, the crime filter and district tags."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        articles = art.extract_articles(batch)
        tagged = art.tag_crime_articles(articles, lexicon, places)
        columns = tagged.select("page_id", "titulo", "descripcion", "fecha_publicacion", "ubicacion")
        commit_once(batch.sparkSession, columns, out, _batch_name(batch_id))
    return _run(_source(spark, source, max_files), handle, checkpoint, available_now=available_now)


def stream_crime_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Article fetches extracted, filtered and tagged as a stream."""
    out = fresh_path(spark, "stream_crime_articles")
    run_crime_articles(spark, table_path(tables, "web_pages"), read_table(spark, tables, "crime_lexicon"),
                       read_table(spark, tables, "places"), f"{out}/articles", f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/articles").select(
        "page_id", "titulo", "descripcion", "fecha_publicacion", "ubicacion")


def daily_type_counts(incidents: DataFrame) -> DataFrame:
    """Running distinct reports per UTC arrival day and trimmed, upper-cased type.

    Copies of a report are dropped by news id with state kept across restarts and no
    watermark, so no row is ever dropped for arriving late.
    """
    keyed = incidents.select("news_id", utc_date(F.col("ingested_at")).alias("dia"),
                             F.upper(F.trim(F.col("tipo_delito"))).alias("tipo"))
    return keyed.dropDuplicates(["news_id"]).groupBy("dia", "tipo").agg(F.count(F.lit(1)).alias("cantidad"))


def run_daily_type_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True):
    """Streams incidents into a table of running counts, one complete snapshot per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch.sparkSession, batch, out, _batch_name(batch_id))
    counts = daily_type_counts(_source(spark, source, max_files))
    return _run(counts, handle, checkpoint, output_mode="complete", available_now=available_now)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete snapshot written by a complete-mode stream."""
    version = latest_version(spark, out)
    if version is None:
        raise ValueError(f"no snapshot committed under {out}")
    return read_version(spark, out, version)


def stream_daily_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running distinct incidents per arrival day and crime type, from the incident stream."""
    out = fresh_path(spark, "stream_daily_counts")
    run_daily_type_counts(spark, table_path(tables, "incidents"), f"{out}/counts", f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/counts").select("dia", "tipo", "cantidad")


def run_upsert_articles(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Streams page fetches into the current-article table, merging each batch by url."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_articles(batch.sparkSession, table, batch)
    return _run(_source(spark, source, max_files), handle, checkpoint, available_now=available_now)


def stream_upsert_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The current-article table kept up to date from a stream of page fetches."""
    out = fresh_path(spark, "stream_current_articles")
    run_upsert_articles(spark, table_path(tables, "web_pages"), f"{out}/table", f"{out}/_checkpoint")
    return current_articles(spark, f"{out}/table")
