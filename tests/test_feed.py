"""Feed pages to items: odd bodies, URLs, repeats, the paging chain and resumable ingest."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cronica.operators import feed
from cronica.plans.feed_jobs import follow_feed_chain, ingest_batch, ingested_items, ingested_rejects, resume_ingest

SCHEMA = "fetch_id long, feed_offset long, section string, fetched_at timestamp, status int, body string"


def story(sid, path=None, headline=None, site="diario"):
    """A made-up feed story for the test."""
    item = {"_id": sid, "headlines": {"basic": headline or f"t{sid}"}}
    item["websites"] = {site: {"website_url": path}} if path else {}
    return item


def body(stories, nxt=None):
    return json.dumps({"content_elements": stories, "next": nxt})


def pages(spark, rows):
    t = datetime(2024, 1, 1)
    return spark.createDataFrame([(f, o, "/lima", ts or t, s, b) for f, o, ts, s, b in rows], SCHEMA)


def sample(spark):
    return pages(spark, [
        (1, 0, None, 200, body([story("a", "/x/a/"), story("b", "/x/b/"), story("c")], 100)),
        (2, 100, None, 200, body([story("c", "/x/c/"), story("d", "/x/d/", site="otro")], 100)),
        (3, 200, None, 200, body([], 100)),
        (4, 300, None, 200, '{"content_elements": [{"_id": "e"'),
        (5, 400, None, 429, '{"error": "too many requests"}'),
        (6, 100, None, 200, body([story("c", "/x/c/")], 100)),
        (7, 500, None, 200, "[1, 2]"),
    ])


def test_items_and_rejects(spark):
    items, rejects = feed.feed_items(sample(spark))
    got = sorted((r.fetch_id, r.position, r.story_id, r.website_url) for r in items.collect())
    assert got == [(1, 0, "a", "/x/a/"), (1, 1, "b", "/x/b/"), (1, 2, "c", None), (2, 0, "c", "/x/c/"),
                   (2, 1, "d", None), (6, 0, "c", "/x/c/")]
    reasons = {r.fetch_id: r.reason for r in rejects.collect()}
    assert reasons == {4: "not a json object", 5: "error object", 7: "not a json object"}


def test_items_per_page_and_urls(spark):
    counts = {r.fetch_id: r.cantidad for r in feed.items_per_page(sample(spark)).collect()}
    assert counts == {1: 3, 2: 2, 3: 0, 6: 1}
    items, _ = feed.feed_items(sample(spark))
    urls = {r.url: (r.story_id, r.n_items) for r in feed.article_urls(items, "https://d.pe").collect()}
    assert urls == {"https://d.pe/x/a/": ("a", 1), "https://d.pe/x/b/": ("b", 1), "https://d.pe/x/c/": ("c", 2)}


def test_story_repeats(spark):
    items, _ = feed.feed_items(sample(spark))
    out = [(r.story_id, r.n_pages, r.offsets) for r in feed.story_repeats(items).collect()]
    assert sorted(out) == [("c", 3, [0, 100])]


def walk(rows):
    """Brute-force walk of the chain, for comparison."""
    best = {}
    for fid, off, ts, status, text in rows:
        try:
            page = json.loads(text)
        except ValueError:
            continue
        if not isinstance(page, dict) or not isinstance(page.get("content_elements"), list):
            continue
        key = (ts, fid)
        if off not in best or key > best[off][0]:
            best[off] = (key, fid, page.get("next"), len(page["content_elements"]))
    if not best:
        return []
    out, at, seen = [], min(best), set()
    while at in best and at not in seen:
        seen.add(at)
        _, fid, nxt, n = best[at]
        out.append((len(out), at, fid, n))
        if nxt is None or n == 0:
            break
        at = nxt
    return out


def chain(spark, rows):
    nodes = feed.chain_nodes(pages(spark, rows))
    got = feed.follow_chain(nodes, lambda df: df.checkpoint(eager=True)).collect()
    return sorted(tuple(r) for r in got)


def test_chain_matches_brute_force(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    one = [story("a")]
    rows = [(1, 0, t1, 200, body(one, 100)), (2, 100, t1, 200, body(one, 100)), (3, 100, t2, 200, body(one, 300)),
            (4, 200, t1, 200, body(one, 300)), (5, 300, t1, 200, body(one, 400)), (6, 400, t1, 200, body([], 500)),
            (7, 500, t1, 200, body(one, 600)), (8, 600, t1, 200, "{bad")]
    assert chain(spark, rows) == walk(rows)
    assert [r[1] for r in walk(rows)] == [0, 100, 300, 400]


def test_chain_stops_at_missing_page_and_loops(spark):
    t = datetime(2024, 1, 1)
    one = [story("a")]
    gap = [(1, 0, t, 200, body(one, 100)), (2, 100, t, 200, body(one, 150))]
    assert chain(spark, gap) == walk(gap) == [(0, 0, 1, 1), (1, 100, 2, 1)]
    loop = [(1, 0, t, 200, body(one, 100)), (2, 100, t, 200, body(one, 0))]
    assert chain(spark, loop) == walk(loop) == [(0, 0, 1, 1), (1, 100, 2, 1)]
    end = [(1, 0, t, 200, body(one, None))]
    assert chain(spark, end) == walk(end) == [(0, 0, 1, 1)]


def test_stored_chain_matches_a_plain_walk(spark, sf001, odd):
    for tables in (sf001, odd):
        source = spark.read.parquet(f"{tables}/feed_pages.parquet")
        rows = [tuple(r) for r in source.select("fetch_id", "feed_offset", "fetched_at", "status", "body").collect()]
        assert sorted(map(tuple, follow_feed_chain(spark, tables).collect())) == walk(rows)
        assert len(walk(rows)) > 2


def test_resume_ingest_survives_stops_and_repeats(spark, scratch):
    source = sample(spark)
    whole, rejects = feed.feed_items(source)
    expected = sorted(tuple(r) for r in whole.collect())
    table = f"{scratch}/ingest"
    ingest_batch(spark, source.where("fetch_id IN (1, 2)"), table)
    ingest_batch(spark, source.where("fetch_id IN (1, 2)"), table)
    ingest_batch(spark, source.where("fetch_id IN (2, 3, 4)"), table)
    resume_ingest(spark, source, table, batch_size=2)
    resume_ingest(spark, source, table, batch_size=3)
    assert sorted(tuple(r) for r in ingested_items(spark, table).collect()) == expected
    assert sorted(r.fetch_id for r in ingested_rejects(spark, table).collect()) == [4, 5, 7]


def test_key_ranges_cover_every_row_once(spark):
    from cronica.operators.sequence import key_ranges
    df = spark.createDataFrame([(k,) for k in [5, 5, 5, 1, 9, 3, 3, 7, 100, -4]], "k long")
    for n in (1, 2, 3, 7):
        parts = [sorted(r.k for r in df.where(f).collect()) for f in key_ranges(df, "k", n)]
        assert sorted(k for p in parts for k in p) == sorted(r.k for r in df.collect())


def test_resume_ingest_ignores_a_batch_that_never_committed(spark, scratch):
    from cronica.plans.feed_jobs import LEDGER_SCHEMA
    source = sample(spark)
    table = f"{scratch}/crashed"
    # A run that died after writing its batch but before committing it leaves only staging files.
    records = feed.union_batches(feed.feed_records(source),
                                 source.select("fetch_id", "feed_offset").withColumn("kind", F.lit("done")))
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    records.select(*[F.col(c).cast(t) for c, t in empty.dtypes]).write.parquet(f"{table}/staging/dead")
    resume_ingest(spark, source, table, batch_size=3)
    whole, _ = feed.feed_items(source)
    assert sorted(tuple(r) for r in ingested_items(spark, table).collect()) == sorted(tuple(r) for r in whole.collect())


def test_half_written_attempts_never_block_the_next_commit(spark, scratch):
    from cronica.sources import committed
    table, rows = f"{scratch}/t", spark.range(3)
    rows.write.parquet(f"{table}/data/dead")  # died before its marker
    os.makedirs(f"{table}/committed")
    open(f"{table}/committed/0000000000", "w").close()  # died while writing its marker
    assert committed.latest_version(spark, table) is None
    assert committed.commit_once(spark, rows, table, "0000000000")
    assert not committed.commit_once(spark, rows, table, "0000000000")
    assert committed.read_version(spark, table, 0).count() == 3
    with pytest.raises(RuntimeError):
        committed.commit_version(spark, spark.range(5), table, 0)
    assert committed.read_committed(spark, table, "id long").count() == 3


def test_only_whole_json_objects_are_readable(spark):
    bodies = ['{"content_elements": [{"_id": "a"}]}', '{"content_elements": [{"_id": "a"}]} trailing',
              "{'content_elements': [{'_id': 'a'}]}", '{"content_elements": []}, {}', '[{"content_elements": []}]', "", None]
    pages = spark.createDataFrame(list(enumerate(bodies)), "fetch_id long, body string").withColumn("feed_offset", F.col("fetch_id"))
    items, rejects = feed.feed_items(pages)
    assert [r.fetch_id for r in items.collect()] == [0]
    assert sorted(r.fetch_id for r in rejects.collect()) == [1, 2, 3, 4, 5, 6]


def test_a_feed_without_items_gives_an_empty_table(spark, scratch):
    from cronica.plans import feed_jobs
    spark.createDataFrame([(1, 0, "no json")], "fetch_id long, feed_offset long, body string").write.parquet(f"{scratch}/feed_pages.parquet")
    assert feed_jobs.ingest_feed_items(spark, scratch).count() == 0


def test_one_of_two_commits_under_one_name_succeeds(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from cronica.sources import committed
    os.makedirs(f"{scratch}/drafts")
    open(f"{scratch}/drafts/half", "w").close()  # another writer has begun its marker
    with ThreadPoolExecutor(8) as pool:
        done = list(pool.map(lambda i: committed.commit_once(spark, spark.range(i + 1), scratch, "0000000000"), range(8)))
    assert done.count(True) == 1
    assert committed.read_version(spark, scratch, 0).count() == done.index(True) + 1
