"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

from cronica.operators import feed
from cronica.plans.article_jobs import upsert_articles
from cronica.sources.tables import read_table
from cronica.streaming import jobs as streams


def split_into_files(df, path, key, parts):
    """Writes a table as several files, one per range of ``key``, oldest first."""
    ordered = df.repartitionByRange(parts, key).sortWithinPartitions(key)
    ordered.write.parquet(path)


def test_feed_stream_restart(spark, sf001, scratch):
    pages = read_table(spark, sf001, "feed_pages")
    split_into_files(pages, f"{scratch}/src", "fetched_at", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.run_feed_items(spark, f"{scratch}/src", out, ckpt, max_files=1)
    streams.run_feed_items(spark, f"{scratch}/src", out, ckpt, max_files=1)
    got = sorted(tuple(r) for r in streams.stream_items(spark, out).collect())
    items, _ = feed.feed_items(pages)
    assert got == sorted(tuple(r) for r in items.collect())


def test_daily_counts_stream(spark, sf001, scratch):
    incidents = read_table(spark, sf001, "incidents")
    split_into_files(incidents, f"{scratch}/src", "ingested_at", 4)
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    streams.run_daily_type_counts(spark, f"{scratch}/src", out, ckpt, max_files=2)
    got = streams.latest_snapshot(spark, out).select("dia", "tipo", "cantidad").collect()
    expected = streams.daily_type_counts(incidents).collect()
    assert {(r.dia, r.tipo): r.cantidad for r in got} == {(r.dia, r.tipo): r.cantidad for r in expected}
    assert len(got) == len(expected)


def test_upsert_stream_equals_batch(spark, sf001, scratch):
    pages = read_table(spark, sf001, "web_pages")
    split_into_files(pages, f"{scratch}/src", "page_id", 3)
    streams.run_upsert_articles(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt", max_files=1)
    from cronica.plans.article_jobs import current_articles
    got = sorted(tuple(r) for r in current_articles(spark, f"{scratch}/table").collect())
    expected = sorted(tuple(r) for r in upsert_articles(spark, sf001).collect())
    assert got == expected


def test_feed_stream_picks_up_new_files_after_restart(spark, sf001, scratch):
    pages = read_table(spark, sf001, "feed_pages").orderBy("fetched_at").collect()
    schema = read_table(spark, sf001, "feed_pages").schema
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(pages[:1], schema).write.parquet(f"{src}/part=0")
    streams.run_feed_items(spark, src, out, ckpt)
    first = streams.stream_items(spark, out).count()
    spark.createDataFrame(pages[1:], schema).write.parquet(f"{src}/part=1")
    streams.run_feed_items(spark, src, out, ckpt)
    streams.run_feed_items(spark, src, out, ckpt)
    got = sorted(tuple(r) for r in streams.stream_items(spark, out).collect())
    items, _ = feed.feed_items(read_table(spark, sf001, "feed_pages"))
    assert 0 < first < len(got)
    assert got == sorted(tuple(r) for r in items.collect())
