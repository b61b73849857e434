"""Story feeds: from stored feed pages to a table of story items, and what is built on it.

A feed page is one stored response of a news section's story feed: a JSON object whose
``content_elements`` array holds up to a page size of stories, and a ``next`` offset.
Parsing uses declared schemas: the page as an array of JSON texts, then each story with its
own schema, so one odd story never makes its whole page unreadable.  Pages that are not a
JSON object with that array (truncated bodies, error objects) go to a rejects output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.text import json_object

PAGE_SCHEMA = "content_elements: ARRAY<STRING>, next: STRING"

COUNT_ITEMS_PER_FEED_PAGE_SQL = """
SELECT fetch_id, feed_offset, cantidad FROM (
  SELECT fetch_id, feed_offset,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.content_elements') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.content_elements') AS BIGINT) END END AS cantidad
  FROM feed_pages)
WHERE cantidad IS NOT NULL
"""

_FEED_ITEMS_CTE = """
pages AS (
  SELECT fetch_id, feed_offset, fetched_at,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.content_elements') = 'ARRAY'
                THEN CAST(json_extract(body, '$.content_elements') AS JSON[]) END END AS elements,
         CASE WHEN json_valid(body) THEN try_cast(json_extract_string(body, '$.next') AS BIGINT) END AS nxt
  FROM feed_pages),
raw_items AS (
  SELECT fetch_id, feed_offset, unnest(generate_series(0, len(elements) - 1)) AS position, unnest(elements) AS e
  FROM pages WHERE elements IS NOT NULL AND len(elements) > 0),
items AS (
  SELECT fetch_id, feed_offset, CAST(position AS INTEGER) AS position,
         json_extract_string(e, '$._id') AS story_id,
         json_extract_string(e, '$.websites.diario.website_url') AS website_url,
         json_extract_string(e, '$.headlines.basic') AS headline
  FROM raw_items)"""

INGEST_FEED_ITEMS_SQL = "WITH" + _FEED_ITEMS_CTE + """
SELECT fetch_id, feed_offset, position, story_id, website_url, headline FROM items
"""

UNION_FEED_BATCHES_SQL = "WITH" + _FEED_ITEMS_CTE + """
SELECT fetch_id, position, story_id FROM items
"""

COLLECT_ARTICLE_URLS_SQL = "WITH" + _FEED_ITEMS_CTE + """
SELECT 'https://www.diario-ejemplo.pe' || website_url AS url, min(story_id) AS story_id, count(*) AS n_items
FROM items WHERE website_url IS NOT NULL GROUP BY 1
"""

PENDING_ARTICLE_URLS_SQL = "WITH feed_urls AS (" + COLLECT_ARTICLE_URLS_SQL + """),
tried AS (SELECT url, count(*) AS n, count(*) FILTER (status = 200 AND html IS NOT NULL) AS fetched,
                 arg_max({'status': status, 'error': error}, {'at': fetched_at, 'id': page_id}) AS last
          FROM web_pages GROUP BY url)
SELECT url, coalesce(n, 0) AS n_intentos, last.status AS ultimo_status, last.error AS ultimo_error
FROM feed_urls LEFT JOIN tried USING (url) WHERE coalesce(fetched, 0) = 0
"""

FEED_STORY_REPEATS_SQL = "WITH" + _FEED_ITEMS_CTE + """
SELECT story_id, count(DISTINCT fetch_id) AS n_pages, list_sort(list(DISTINCT feed_offset)) AS offsets
FROM items WHERE story_id IS NOT NULL GROUP BY story_id HAVING count(DISTINCT fetch_id) >= 2
"""

FOLLOW_FEED_CHAIN_SQL = "WITH RECURSIVE" + _FEED_ITEMS_CTE + """,
ranked AS (SELECT feed_offset, fetch_id, nxt, len(elements) AS n,
                  row_number() OVER (PARTITION BY feed_offset ORDER BY fetched_at DESC, fetch_id DESC) AS rk
           FROM pages WHERE elements IS NOT NULL),
best AS (SELECT feed_offset, fetch_id, nxt, n FROM ranked WHERE rk = 1),
walk AS (
  SELECT 0 AS step, feed_offset, fetch_id, n, nxt, [feed_offset] AS seen FROM best WHERE feed_offset = (SELECT min(feed_offset) FROM best)
  UNION ALL
  SELECT w.step + 1, b.feed_offset, b.fetch_id, b.n, b.nxt, list_append(w.seen, b.feed_offset)
  FROM walk w JOIN best b ON b.feed_offset = w.nxt
  WHERE w.n > 0 AND NOT list_contains(w.seen, b.feed_offset))
SELECT CAST(step AS INTEGER) AS step, feed_offset, fetch_id, CAST(n AS INTEGER) AS n_items FROM walk
"""

ITEM_COLUMNS = ["fetch_id", "feed_offset", "position", "story_id", "website_url", "headline"]


def feed_requests(spark, template: str, pages: int, page_size: int = 100, placeholder: str = "{offset}"):
    """One request URL per feed page, at offsets 0, page_size, 2 * page_size, ...

    The template's placeholder is replaced by the offset (a plain replace: feed templates
    hold percent escapes, which a format string would misread).
    """
    offsets = spark.range(0, pages * page_size, page_size).select(F.col("id").alias("feed_offset"))
    return offsets.withColumn("url", F.replace(F.lit(template), F.lit(placeholder),
                                                F.col("feed_offset").cast("string")))


def story_schema(site: str) -> str:
    return (f"_id STRING, headlines STRUCT<basic: STRING>, "
            f"websites STRUCT<`{site}`: STRUCT<website_url: STRING>>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``elements`` (the array of story JSON texts, NULL when unreadable) and ``next``."""
    return (pages.withColumn("_page", json_object(F.col("body"), PAGE_SCHEMA))
            .withColumn("is_object", F.col("_page").isNotNull())
            .withColumn("elements", F.col("_page.content_elements"))
            .withColumn("next", F.col("_page.next").try_cast("bigint"))
            .drop("_page"))


def readable() -> Column:
    """The page parsed as a JSON object with a story array."""
    return F.col("elements").isNotNull()


def reject_reason() -> Column:
    """Why a page gives no items: not JSON, an error object, or no story array."""
    return (F.when(~F.col("is_object"), F.lit("not a json object"))
            .when(F.get_json_object(F.col("body"), "$.error").isNotNull(), F.lit("error object"))
            .otherwise(F.lit("no content_elements array")))


def feed_records(pages: DataFrame, site: str = "diario") -> DataFrame:
    """Items and rejects in one pass: each page is parsed once.

    Readable pages give one row per story element (``kind`` 'item'); an unreadable page
    gives one row with its ``reason`` (``kind`` 'reject'); an empty array gives nothing.
    Writing the result partitioned by ``kind`` stores both tables with a single scan.
    """
    parsed = parse_pages(pages.select("fetch_id", "feed_offset", "body"))
    slots = F.when(readable(), F.transform("elements", lambda e, i: F.struct(i.alias("position"), e.alias("element"))))
    reject_slot = F.array(F.struct(F.lit(None).cast("int").alias("position"),
                                   F.lit(None).cast("string").alias("element")))
    exploded = parsed.select("fetch_id", "feed_offset", readable().alias("ok"),
                             F.when(~readable(), reject_reason()).alias("reason"),
                             F.explode(F.coalesce(slots, reject_slot)).alias("slot"))
    story = F.from_json(F.col("slot.element"), story_schema(site))
    return (exploded.withColumn("s", story)
            .select("fetch_id", "feed_offset", F.col("slot.position").cast("int").alias("position"),
                    F.col("s._id").alias("story_id"),
                    F.col(f"s.websites.`{site}`.website_url").alias("website_url"),
                    F.col("s.headlines.basic").alias("headline"),
                    F.when(F.col("ok"), F.lit("item")).otherwise(F.lit("reject")).alias("kind"),
                    "reason"))


def feed_items(pages: DataFrame, site: str = "diario") -> tuple[DataFrame, DataFrame]:
    """Items of the readable pages and the rejected pages with their reason."""
    records = feed_records(pages, site)
    items = records.where(F.col("kind") == "item").select(*ITEM_COLUMNS)
    rejects = records.where(F.col("kind") == "reject").select("fetch_id", "reason")
    return items, rejects


def items_per_page(pages: DataFrame) -> DataFrame:
    """Story count of every readable page (0 for an empty array)."""
    parsed = parse_pages(pages.select("fetch_id", "feed_offset", "body"))
    return parsed.where(readable()).select("fetch_id", "feed_offset",
                                           F.size("elements").cast("bigint").alias("cantidad"))


def article_urls(items: DataFrame, base_url: str) -> DataFrame:
    """Distinct article URLs: the base followed by the story's site path, unchanged.

    ``story_id`` is the smallest id giving the URL and ``n_items`` counts every element
    that gave it, repeats and re-fetches included.
    """
    present = items.where(F.col("website_url").isNotNull())
    return (present.groupBy(F.concat(F.lit(base_url), F.col("website_url")).alias("url"))
            .agg(F.min("story_id").alias("story_id"), F.count(F.lit(1)).alias("n_items")))


def pending_urls(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """URLs without a successful fetch (status 200 and a body), their attempts and the latest outcome."""
    success = (F.col("status") == 200) & F.col("html").isNotNull()
    tried = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(success, F.lit(False))).alias("done"),
        F.max_by(F.struct("status", "error"), F.struct("fetched_at", "page_id")).alias("last"))
    return (urls.select("url").join(tried, "url", "left").where(~F.coalesce("done", F.lit(False)))
            .select("url", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_intentos"),
                    F.col("last.status").alias("ultimo_status"), F.col("last.error").alias("ultimo_error")))


def story_repeats(items: DataFrame) -> DataFrame:
    """Stories found in two or more distinct fetched pages, with their distinct offsets."""
    pages = items.where(F.col("story_id").isNotNull()).select("story_id", "fetch_id", "feed_offset").distinct()
    return (pages.groupBy("story_id")
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.array_sort(F.collect_set("feed_offset")).alias("offsets"))
            .where(F.col("n_pages") >= 2))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Appends batches (UNION ALL by column name): duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def chain_nodes(pages: DataFrame) -> DataFrame:
    """One page per offset: the readable fetch with the latest time, ties by larger fetch id."""
    parsed = parse_pages(pages.select("fetch_id", "feed_offset", "fetched_at", "body")).where(readable())
    best = F.max_by(F.struct("fetch_id", "next", F.size("elements").alias("n_items")),
                    F.struct("fetched_at", "fetch_id"))
    return (parsed.groupBy("feed_offset").agg(best.alias("b"))
            .select("feed_offset", "b.fetch_id", "b.next", F.col("b.n_items").cast("int").alias("n_items")))


def follow_chain(nodes: DataFrame, materialize) -> DataFrame:
    """The pages visited walking from the smallest offset along ``next``, the offset of the page after, until the chain breaks.

    The walk is list ranking by pointer doubling: jump tables for 1, 2, 4, ... steps are
    built with self-joins, then the start's reachable steps are expanded from the longest
    jump down.  That takes O(log n) joins instead of one job per page.  ``materialize``
    stores each intermediate table (checkpoint or written table) so plans stay small.
    A chain that loops is cut before its first repeated page.
    """
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.lit(0).alias("step"), "feed_offset", "fetch_id", "n_items").limit(0)
    targets = nodes.select(F.col("feed_offset").alias("dst"))
    hops = (nodes.where(F.col("next").isNotNull() & (F.col("n_items") > 0))
            .select(F.col("feed_offset").alias("src"), F.col("next").alias("dst"))
            .join(targets, "dst", "left_semi"))
    jumps = [materialize(hops)]
    while (1 << len(jumps)) <= n:
        prev = jumps[-1]
        doubled = (prev.alias("a").join(prev.alias("b"), F.col("a.dst") == F.col("b.src"))
                   .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")))
        jumps.append(materialize(doubled))
    start = nodes.agg(F.min("feed_offset").alias("at"))
    reached = materialize(start.select("at", F.lit(0).cast("bigint").alias("step")))
    for level in range(len(jumps) - 1, -1, -1):
        moved = (reached.join(jumps[level], reached["at"] == jumps[level]["src"])
                 .select(F.col("dst").alias("at"), (F.col("step") + F.lit(1 << level)).alias("step")))
        reached = materialize(reached.unionByName(moved))
    visits = materialize(reached.join(nodes, reached["at"] == nodes["feed_offset"]))
    # Cut a looping chain before the first page seen for the second time.
    firsts = visits.groupBy("feed_offset").agg(F.min("step").alias("first"))
    again = (visits.join(firsts, "feed_offset").where(F.col("step") > F.col("first"))
             .agg(F.min("step")).first()[0])
    kept = visits if again is None else visits.where(F.col("step") < F.lit(again))
    return kept.select(F.col("step").cast("int").alias("step"), "feed_offset", "fetch_id", "n_items")
