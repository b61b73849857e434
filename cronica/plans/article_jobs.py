"""Jobs over stored article fetches and the second site's pages.

Extraction writes an articles table; the current-article table is a versioned table that
each batch of fetches is merged into by url; crime articles are exported as CSV; listing
texts are written as blank-line-separated records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.operators import articles as art
from cronica.operators.sequence import key_ranges
from cronica.session import fresh_path
from cronica.sources import bucketed
from cronica.sources.committed import commit_batch
from cronica.sources.csv_io import read_csv, write_csv, write_text_records
from cronica.sources.fetch import collect_politely
from cronica.sources.tables import read_table

UPSERT_COLUMNS = ["url", "page_id", "fetched_at", "titulo", "descripcion", "fecha_publicacion"]
ARTICLES = "url string, page_id bigint, fetched_at timestamp, titulo string, descripcion string, fecha_publicacion string"


def _web_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "web_pages")


def store_articles(spark: SparkSession, tables: str, keys=("page_id", "url")) -> DataFrame:
    """Extracts every successful fetch once, stores the articles and returns a scan of them."""
    out = fresh_path(spark, "articles")
    art.extract_articles(_web_pages(spark, tables), keys).write.parquet(out)
    return spark.read.parquet(out)


def extract_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Title, body and publication date of every successfully fetched article page."""
    return store_articles(spark, tables)


def merge_articles(spark: SparkSession, table: str, fetches: DataFrame) -> int | None:
    """Merges a batch of page fetches into the current-article table by url.

    Only successful fetches count, and a row changes only when the incoming fetch is newer (later
    time, then larger page id); merging a batch twice changes nothing.  Only the newest fetch of
    a url is parsed, if at all, and only the buckets of changed urls are written.  Returns the number
    of the newest version, None if the table is still empty.
    """
    newest = art.newest_fetches(fetches)

    def changed(current: DataFrame) -> DataFrame:
        return art.extract_newer(fetches, newest, current).select(*UPSERT_COLUMNS)

    return bucketed.merge(spark, table, ARTICLES, newest.select("url"), changed)


def current_articles(spark: SparkSession, table: str) -> DataFrame:
    """One row per url with at least one successful fetch so far."""
    return bucketed.read_current(spark, table, ARTICLES)


def upsert_articles(spark: SparkSession, tables: str, n_batches: int = 4) -> DataFrame:
    """One current article per url, merging fetches batch by batch so the latest wins.

    Batches are page-id ranges merged newest range first, so later merges bring older
    fetches that must not replace newer ones.
    """
    pages = _web_pages(spark, tables)
    table = fresh_path(spark, "current_articles")
    for batch in reversed(key_ranges(pages, "page_id", n_batches)):
        merge_articles(spark, table, pages.where(batch))
    return current_articles(spark, table)


def article_title_changes(spark: SparkSession, tables: str) -> DataFrame:
    """URLs whose extracted title changed between consecutive successful fetches."""
    articles = store_articles(spark, tables, keys=("url", "page_id", "fetched_at"))
    return art.title_changes(articles)


def collect_news(requests: DataFrame, transport: Callable, folder: str, per_host: int = 2) -> DataFrame:
    """One collection run: asks for every requested url, up to three times, and stores the extracted articles.

    One row per url with the requests made, the last status, and title, body and date (NULL if every request
    failed).  Answers and articles are kept in ``folder``; a run that starts again there asks for no finished
    url.  See :func:`cronica.sources.fetch.collect_politely` for ``requests`` and ``transport``.
    """
    answers = collect_politely(requests, transport, f"{folder}/answers", per_host)
    found = art.extract_articles(answers, keys=("url", "n_intentos", "status"))
    failed = answers.where(~F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False)))
    articles = found.unionByName(failed.select("url", "n_intentos", "status"), allowMissingColumns=True)
    spark = requests.sparkSession
    return spark.read.parquet(commit_batch(spark, articles, f"{folder}/articles"))


CRIME_ARTICLE = "page_id bigint, titulo string, descripcion string, fecha_publicacion string, ubicacion string"


def _export_crime_articles(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    """The stored crime articles with their districts, and the folder of their CSV export."""
    articles = store_articles(spark, tables)
    tagged = art.tag_crime_articles(articles, read_table(spark, tables, "crime_lexicon"), read_table(spark, tables, "places"))
    out = fresh_path(spark, "article_exports")
    write_csv(articles, f"{out}/articles")
    tagged.select("page_id", "titulo", "descripcion", "fecha_publicacion", "ubicacion").write.parquet(f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    write_csv(tagged, f"{out}/crime_articles")
    return tagged, f"{out}/crime_articles"


def tag_crime_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Crime-titled articles with the districts their body names, exported as CSV.

    All extracted articles and the tagged crime articles are both written as UTF-8 CSV with
    a header, with options that read back to the same values.
    """
    return _export_crime_articles(spark, tables)[0]


def export_crime_articles_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Crime articles as their CSV export holds them, and whether each equals the tagged article in every character."""
    tagged, path = _export_crime_articles(spark, tables)
    return art.compared_export(tagged, read_csv(spark, path, CRIME_ARTICLE, sep=","))


def scrape_listing_records(spark: SparkSession, tables: str) -> DataFrame:
    """Card and story texts of the second site, stripped and written as text records."""
    records = art.listing_records(read_table(spark, tables, "listing_pages"))
    out = fresh_path(spark, "listing_records")
    records.write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_records(stored, "text", f"{out}/text", ["page_id", "position"])
    return stored


def listing_card_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Date and headline of every card on the second site's listing pages."""
    return art.card_fields(read_table(spark, tables, "listing_pages"))


def combine_crime_news(spark: SparkSession, tables: str) -> DataFrame:
    """Crime news of both sites in one dated table with the districts they name, stored before it is returned."""
    news = art.crime_news(upsert_articles(spark, tables), listing_card_fields(spark, tables),
                          read_table(spark, tables, "crime_lexicon"), read_table(spark, tables, "places"))
    out = fresh_path(spark, "crime_news")
    news.write.parquet(out)
    return spark.read.parquet(out)
