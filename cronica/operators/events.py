"""Reports that tell of the same event: same district, at most a day apart, and mostly the same words in their titles.

Equal titles of a day are one item.  Two titles that share enough words always share one of their few rarest,
so only items that have such a word in common are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.text import WORD, fold
from cronica.operators.graph import groups
from cronica.session import stored

# Words that both titles have, out of the words that either has, in tenths.
SIMILAR = 7


def title_words(title: Column) -> Column:
    """The distinct words of a title, sorted: runs of letters and digits in lower case, without acute accents and diaeresis."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(fold(title), F.lit(WORD), 0)))


def _links(items: DataFrame) -> DataFrame:
    """(a, b): items (id, distrito_norm, fecha, words) that tell of the same event."""
    words = items.select("id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    n = F.size("ordered")
    rarest = (words.join(counts, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
              .select("id", F.explode(F.slice("ordered", F.lit(1), n - F.ceil(n * SIMILAR / 10).cast("int") + 1)).alias("rare")))
    keyed = stored(items.join(rarest, "id").select("id", "distrito_norm", "fecha", "words", "rare.word"), "title-keys")
    own = keyed.select("distrito_norm", "word", F.col("fecha").alias("day"), F.col("id").alias("a"), F.col("words").alias("words_a"))
    # An item also stands under the next day, where that day's items find it.
    other = keyed.select("distrito_norm", "word", F.explode(F.array("fecha", F.date_add("fecha", 1))).alias("day"), "fecha",
                         F.col("id").alias("b"), F.col("words").alias("words_b"))
    both = F.size(F.array_intersect("words_a", "words_b"))
    return (own.join(other, ["distrito_norm", "word", "day"])
            .where((F.col("fecha") < F.col("day")) | (F.col("a") < F.col("b")))
            .where(both * 10 >= (F.size("words_a") + F.size("words_b") - both) * SIMILAR)
            .select("a", "b").distinct())


def group_events(clean: DataFrame) -> DataFrame:
    """(news_id, evento, n_noticias, n_fuentes) for clean incidents with ``titulo`` and ``fuente``.

    ``evento`` is the smallest news_id among all reports linked directly or through others.  A report without a
    district, a date or a word in its title is an event of its own.
    """
    rows = stored(clean.select("news_id", "distrito_norm", "fecha", "fuente", title_words(F.col("titulo")).alias("words")), "titles")
    same = ["distrito_norm", "fecha", "words"]
    items = stored(rows.dropna(subset=same).where(F.size("words") > 0).groupBy(same).agg(F.min("news_id").alias("id")), "title-items")
    rooted = items.join(groups(_links(items)), "id", "left").select(*same, F.coalesce("root", "id").alias("root"))
    placed = stored(rows.join(rooted, same, "left").select("news_id", "fuente", F.coalesce("root", "news_id").alias("root")), "events")
    events = (placed.groupBy("root", "fuente").agg(F.min("news_id").alias("evento"), F.count("*").alias("n"))
              .groupBy("root").agg(F.min("evento").alias("evento"), F.sum("n").alias("n_noticias"), F.count("fuente").alias("n_fuentes")))
    return placed.join(events, "root").select("news_id", "evento", "n_noticias", "n_fuentes")
