"""Articles from stored page fetches: extraction, current-article merge, title changes,
crime tagging and the second site's listing records.

HTML is parsed in Python on the executors by the lenient parser of :mod:`cronica.functions.html`:
articles a hundred pages at a time, so that a worker's memory does not depend on how many there are, and
listing pages in Arrow batches.  Filters on the fetch status run in the Parquet scan before that.  Everything after
extraction (filters, tags, merges, windows) is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.dates import DAY_MONTH_YEAR, parse_publication_date
from cronica.functions.html import child_path, class_is, has_class, parse_html, parse_path
from cronica.functions.text import strip_punctuation
from cronica.operators import crime
from cronica.operators.sequence import with_previous
from cronica.session import ship_package

TITLE_DIV = "f just-center"
TITLE_CLASS = "sht__title"
TIME_DIV = "s-aut__time"
BODY_DIV = "story-contents w-full"
MISSING = "none"

LISTING_CARDS = "/html/body/div[9]/section[2]/div"
STORY_TEXT = "/html/body/div[9]/section/article/div/section/div/div[2]"
CARD_POSITIONS = range(5, 31)

ARTICLE_COLUMNS = ["titulo", "descripcion", "fecha_publicacion"]


def extract_article(markup: str, missing: str | None = MISSING) -> tuple[str | None, str | None, str | None]:
    """Title, body and publication date of one article page.

    Title: in the first div whose class is exactly 'f just-center', the first h1 with
    itemprop 'name' and class 'sht__title', all its text, untrimmed.  Body: in the first div
    of class 'story-contents w-full', the text of every p with itemprop 'description', joined
    with nothing.  Date: in the title div, the first 's-aut__time' div, in it the first time
    with a datetime attribute.  A missing title or body is ``missing``; a missing date NULL.
    """
    root = parse_html(markup)
    title, published = missing, None
    head = root.find("div", class_is(TITLE_DIV))
    if head is not None:
        h1 = head.find("h1", lambda n: n.attrs.get("itemprop") == "name" and has_class(TITLE_CLASS)(n))
        if h1 is not None:
            title = h1.text()
        clock = head.find("div", has_class(TIME_DIV))
        if clock is not None:
            stamp = clock.find("time", lambda n: "datetime" in n.attrs)
            if stamp is not None:
                published = stamp.attrs["datetime"]
    body = missing
    container = root.find("div", class_is(BODY_DIV))
    if container is not None:
        paragraphs = container.find_all("p", lambda n: n.attrs.get("itemprop") == "description")
        if paragraphs:
            body = "".join(p.text() for p in paragraphs)
    return title, body, published


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with HTTP 200 and a body; the filter is pushed into the Parquet scan."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def extract_articles(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per successful fetch: the keys plus title, body and publication date."""
    ship_package(pages.sparkSession)
    # Without Arrow, Python gets a hundred pages at a time rather than ten thousand.  Called nondeterministic,
    # the parser runs once per page, whatever filters on its results follow.
    parsed = F.udf(extract_article, ", ".join(f"{c} string" for c in ARTICLE_COLUMNS), useArrow=False).asNondeterministic()
    return successful(pages).select(*keys, parsed("html").alias("article")).select(*keys, "article.*")


def title_changes(articles: DataFrame) -> DataFrame:
    """Consecutive successful fetches of a url (by time, then page id) whose titles differ.

    The previous fetch comes from :func:`cronica.operators.sequence.with_previous`, which
    keeps a url fetched very many times spread over many tasks.
    """
    paired = with_previous(articles.select("url", "page_id", "fetched_at", "titulo"), "url",
                           ["fetched_at", "page_id"], ["titulo"])
    return (paired.where(F.col("has_previous") & ~F.col("prev_titulo").eqNullSafe(F.col("titulo")))
            .select("url", "page_id", F.col("prev_titulo").alias("titulo_antes"),
                    F.col("titulo").alias("titulo_despues")))


def tag_crime_articles(articles: DataFrame, lexicon: DataFrame, places: DataFrame) -> DataFrame:
    """Articles whose title holds a crime word, with the places their body names as text."""
    kept = crime.filter_crime_titles(articles, lexicon, col="titulo")
    tagged = crime.tag_districts(kept, places, col="descripcion")
    return tagged.withColumn("ubicacion", crime.join_locations(F.col("ubicacion")))


def compared_export(rows: DataFrame, exported: DataFrame, key: str = "page_id") -> DataFrame:
    """What an export holds for every key in it or in the original ``rows``, and whether both are the same (``igual``).

    They are if the key is once in each and all values are equal, NULL only to NULL.  A key without an exported
    row has NULLs.  Rows are counted by key first, so repeated rows on either side never multiply.
    """
    values = [c for c in rows.columns if c != key]

    def once(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(f"n_{name}"), F.min(F.struct(*values)).alias(name))

    both = once(rows, "own").join(once(exported, "read"), key, "full")
    same = (F.col("n_own") == 1) & (F.col("n_read") == 1) & F.col("own").eqNullSafe(F.col("read"))
    return both.select(key, *(F.col("read")[c].alias(c) for c in values), F.coalesce(same, F.lit(False)).alias("igual"))


def listing_texts(markup: str, kind: str) -> list[tuple[int, str]]:
    """(position, text) pairs of one page of the second site.

    A listing page gives positions 5..30 among the element children of the cards
    container ('' where there is no such child); a story page gives position 0, its text
    block.  Several matching containers have their texts concatenated.
    """
    root = parse_html(markup)
    if kind == "listing":
        containers = child_path(root, parse_path(LISTING_CARDS))
        rows = []
        for position in CARD_POSITIONS:
            texts = [c.elements()[position - 1].text() for c in containers if len(c.elements()) >= position]
            rows.append((position, "".join(texts)))
        return rows
    return [(0, "".join(n.text() for n in child_path(root, parse_path(STORY_TEXT))))]


def _listing_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, kinds, positions, texts = [], [], [], []
        for page_id, kind, html in zip(pdf["page_id"], pdf["kind"], pdf["html"]):
            for position, text in listing_texts(html, kind):
                ids.append(page_id)
                kinds.append(kind)
                positions.append(position)
                texts.append(text)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "kind": kinds,
                            "position": pd.Series(positions, dtype="int32"), "text": texts})


def listing_records(pages: DataFrame) -> DataFrame:
    """Card and story texts of the second site with punctuation stripped.

    Story text also loses its newlines (with nothing in their place); card text keeps them.
    Stripping runs as a JVM regular expression after the Python extraction.
    """
    ship_package(pages.sparkSession)
    raw = pages.select("page_id", "kind", "html").mapInPandas(
        _listing_batches, "page_id bigint, kind string, position int, text string")
    is_story = F.col("kind") == F.lit("story")
    text = F.when(is_story, strip_punctuation(F.col("text"), drop_newlines=True)).otherwise(
        strip_punctuation(F.col("text")))
    return raw.select("page_id", "position", text.alias("text"))


def _card_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            cards = [c.elements() for c in child_path(parse_html(html), parse_path(LISTING_CARDS))]
            for i in range(max(map(len, cards), default=0)):
                rows.append((page_id, i + 1, "".join(c[i].text() for c in cards if i < len(c)).strip()))
        yield pd.DataFrame(rows, columns=["page_id", "position", "card"]).astype({"page_id": "int64", "position": "int32"})


def card_fields(pages: DataFrame) -> DataFrame:
    """(page_id, position, fecha, titular) of every card on the second site's listing pages.

    A card starts with a line that holds its date.  Without a real date there, the whole text is
    the headline and fecha is NULL.  Headlines lose their punctuation, like other texts of this site.
    """
    ship_package(pages.sparkSession)
    cards = (pages.where((F.col("kind") == "listing") & F.col("html").isNotNull()).select("page_id", "html")
             .mapInPandas(_card_batches, "page_id bigint, position int, card string"))
    first_line = F.when(F.contains("card", F.lit("\n")), _trimmed(F.substring_index("card", "\n", 1)))
    dated = cards.withColumn("fecha", F.when(first_line.rlike(DAY_MONTH_YEAR), parse_publication_date(first_line)))
    headline = F.when(F.col("fecha").isNull(), F.col("card")).otherwise(
        F.substr("card", F.instr("card", "\n") + 1))
    return dated.select("page_id", "position", "fecha", _trimmed(strip_punctuation(headline)).alias("titular"))


def _trimmed(col: Column) -> Column:
    """Without Unicode white space at both ends."""
    return F.regexp_replace(col, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def crime_news(articles: DataFrame, cards: DataFrame, lexicon: DataFrame, places: DataFrame) -> DataFrame:
    """Crime news of both sites: (fuente, url, fecha, titulo, ubicacion).

    ``articles`` is the current-article table of the first site ('diario'), whose places are looked for in
    the body.  ``cards`` are the second site's ('tv'), which have a headline only; a card shown on
    several pages counts once.
    """
    diario = articles.select(F.lit("diario").alias("fuente"), "url", parse_publication_date(F.col("fecha_publicacion")).alias("fecha"),
                             "titulo", F.col("descripcion").alias("texto"))
    tv = cards.select(F.lit("tv").alias("fuente"), F.lit(None).cast("string").alias("url"), "fecha",
                      F.col("titular").alias("titulo"), F.col("titular").alias("texto")).distinct()
    kept = crime.filter_crime_titles(diario.union(tv), lexicon)
    return crime.tag_districts(kept, places, col="texto").select("fuente", "url", "fecha", "titulo", "ubicacion")


def newest_fetches(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, page_id) of the latest successful fetch of every url, ties by the larger page id."""
    latest = F.max(F.struct("fetched_at", "page_id")).alias("latest")
    return successful(pages).groupBy("url").agg(latest).select("url", "latest.fetched_at", "latest.page_id")


def extract_newer(pages: DataFrame, newest: DataFrame, current: DataFrame) -> DataFrame:
    """Articles of those ``newest`` fetches that are newer than the row ``current`` has for their url.

    Which fetches these are is settled from keys and times alone, so no other page is parsed.
    """
    known = current.select("url", F.struct("fetched_at", "page_id").alias("known"))
    newer = (newest.join(known, "url", "left")
             .where(F.col("known").isNull() | (F.struct("fetched_at", "page_id") > F.col("known"))).drop("known"))
    keys = ["url", "fetched_at", "page_id"]
    return extract_articles(pages.join(newer, keys, "left_semi"), ("url", "page_id", "fetched_at")).dropDuplicates(["url"])
