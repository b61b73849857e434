"""Jobs over the stored story feed: items, rejects, URLs to fetch, repeats and paging.

The items table is the base of the article pipeline: its website paths become the URLs to
fetch.  Ingest writes items and rejects as stored tables; the resumable variant commits
batches atomically with a record of the pages they covered, so stops, restarts and repeated
submissions never lose or duplicate a page's items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.operators import feed
from cronica.operators.sequence import key_ranges
from cronica.session import checkpointed, fresh_path
from cronica.sources.committed import commit_batch, read_committed
from cronica.sources.tables import read_table

SITE = "diario"
BASE_URL = "https://www.diario-ejemplo.pe"

# Batches of a resumable ingest, whatever the number of pages.
BATCHES = 8

LEDGER_SCHEMA = ("fetch_id BIGINT, feed_offset BIGINT, position INT, story_id STRING, "
                 "website_url STRING, headline STRING, kind STRING, reason STRING")


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_pages")


def _items(spark: SparkSession, tables: str) -> DataFrame:
    # Pages lie close together in a few files, and parsing them takes far longer than moving them.
    items, _ = feed.feed_items(_pages(spark, tables).repartition("fetch_id"), SITE)
    return items


def ingest_feed_items(spark: SparkSession, tables: str) -> DataFrame:
    """Story items of every readable feed page, stored with a table of rejected pages."""
    out = fresh_path(spark, "feed_items")
    feed.feed_records(_pages(spark, tables), SITE).write.partitionBy("kind").parquet(out)
    # With a declared schema, a feed without any item reads as an empty table.
    return spark.read.schema(LEDGER_SCHEMA).parquet(out).where("kind = 'item'").select(*feed.ITEM_COLUMNS)


def count_items_per_feed_page(spark: SparkSession, tables: str) -> DataFrame:
    """Story items per readable fetched feed page."""
    return feed.items_per_page(_pages(spark, tables))


def collect_article_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct article URLs to fetch, from the stored feed."""
    return feed.article_urls(_items(spark, tables), BASE_URL)


def pending_article_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Article URLs of the feed that were never fetched successfully, with their last attempt."""
    return feed.pending_urls(collect_article_urls(spark, tables), read_table(spark, tables, "web_pages"))


def feed_story_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Stories that appear in more than one readable feed page."""
    return feed.story_repeats(_items(spark, tables))


def union_feed_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Items of all stored feed batches appended, duplicates kept.

    Every stored page is one batch; the batches are read as one multi-file scan, which is
    the union of their items without a plan that grows by one branch per batch.
    """
    return _items(spark, tables).select("fetch_id", "position", "story_id")


def follow_feed_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Pages visited from the smallest offset along each page's next pointer until the chain breaks."""
    nodes = feed.chain_nodes(_pages(spark, tables))
    return feed.follow_chain(nodes, checkpointed)


def ingest_batch(spark: SparkSession, pages: DataFrame, table: str, site: str = SITE) -> str:
    """Ingests one batch of feed pages into a resumable items table.

    Pages already recorded as done are skipped; the batch's items, rejects and a done
    marker per page are committed together in one atomic step.
    """
    done = read_committed(spark, table, LEDGER_SCHEMA).where(F.col("kind") == "done").select("fetch_id")
    todo = pages.join(done.distinct(), "fetch_id", "left_anti")
    records = feed.union_batches(
        feed.feed_records(todo, site),
        todo.select("fetch_id", "feed_offset").withColumn("kind", F.lit("done")),
    )
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    return commit_batch(spark, records.select(*[F.col(c).cast(t) for c, t in empty.dtypes]), table)


def ingested_items(spark: SparkSession, table: str) -> DataFrame:
    ledger = read_committed(spark, table, LEDGER_SCHEMA)
    return ledger.where(F.col("kind") == "item").select(*feed.ITEM_COLUMNS)


def ingested_rejects(spark: SparkSession, table: str) -> DataFrame:
    ledger = read_committed(spark, table, LEDGER_SCHEMA)
    return ledger.where(F.col("kind") == "reject").select("fetch_id", "reason")


def resume_ingest(spark: SparkSession, pages: DataFrame, table: str, batch_size: int = 1000) -> DataFrame:
    """Runs the ingest over ``pages`` in fetch-id ranges of about ``batch_size`` pages.

    May be stopped after any batch and called again with the same table: finished pages
    are skipped, so the final items are those of one ingest over all pages.
    """
    n_pages = pages.count()
    n_batches = max(1, math.ceil(n_pages / batch_size))
    for batch in key_ranges(pages, "fetch_id", n_batches):
        ingest_batch(spark, pages.where(batch), table)
    return ingested_items(spark, table)


def resume_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Feed-item ingest in restartable batches of fetch ids."""
    pages = _pages(spark, tables)
    share = math.ceil(pages.count() / BATCHES)
    return resume_ingest(spark, pages, fresh_path(spark, "feed_ingest"), batch_size=max(share, 1))
