"""Places named in texts, for place lists of any length.

A short list becomes part of the plan (see ``crime.tag_districts``).  A long one is indexed instead: every name is
filed under one run of up to ``GRAM`` letters, the one that fewest other names have.  The
distinct runs of a text are joined with this index, which leaves a few names per text, and only
those are looked for.  So the plan has the same size for any list, and a letter run that
stands in every text leads to few names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.text import fold

GRAM = 4
# Lists up to this length are matched without a join.
SHORT_LIST = 500


def _grams(text: Column, size: Column) -> Column:
    """Every run of ``size`` characters of a text, once."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, size)))


def _index(names: DataFrame) -> DataFrame:
    """(gram, size, name, plain): each name under its rarest run of characters; ``names`` has (name, plain)."""
    runs = names.where("plain <> ''").withColumn("size", F.least(F.length("plain"), F.lit(GRAM)))
    runs = runs.select("name", "plain", "size", F.explode(_grams(F.col("plain"), F.col("size"))).alias("gram"))
    common = runs.groupBy("gram").agg(F.count("*").alias("n"))
    return (runs.join(common, "gram").groupBy("name", "plain", "size")
            .agg(F.min(F.struct("n", "gram"))["gram"].alias("gram")))


def with_candidates(df: DataFrame, names: DataFrame, plain: Column, out: str) -> DataFrame:
    """``df`` with an array ``out`` of (name, plain) that holds every name inside the text ``plain``, and few others.

    Equal texts are looked up once; repeated rows stay repeated.
    """
    mark = F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b"))
    index = _index(names)
    sizes = F.array(*(F.lit(i) for i in range(1, GRAM + 1)))
    texts = df.select(mark.alias("__mark"), plain.alias("__text")).dropDuplicates(["__mark"])
    grams = (texts.select("__mark", "__text", F.explode(sizes).alias("size"))
             .join(F.broadcast(index.select("size").distinct()), "size")  # at most GRAM rows
             .select("__mark", "size", F.explode(_grams(F.col("__text"), F.col("size"))).alias("gram")))
    found = (grams.join(index, ["size", "gram"]).groupBy("__mark")
             .agg(F.collect_set(F.struct("name", "plain")).alias(out)))
    none = F.array().cast(found.schema[out].dataType)
    return (df.withColumn("__mark", mark).join(found, "__mark", "left").drop("__mark")
            .withColumn(out, F.coalesce(out, none)))


def tag_substrings(df: DataFrame, names: DataFrame, col: str, out: str) -> DataFrame:
    """Every name (column ``name``) that is part of the text when both are in lower case, sorted by code point."""
    text = F.lower(F.coalesce(col, F.lit("")))
    rows = with_candidates(df, names.select("name", F.lower("name").alias("plain")).distinct(), text, "__near")
    inside = F.filter("__near", lambda n: F.contains(text, n["plain"]))
    return rows.withColumn(out, F.array_sort(F.transform(inside, lambda n: n["name"]))).drop("__near")


def tag_words(df: DataFrame, names: DataFrame, col: str, out: str) -> DataFrame:
    """Names that the folded text holds as whole words, read from left to right, the longest name first.

    Of names that fold alike, the first by code point stands for all.
    """
    text = fold(F.coalesce(col, F.lit("")))
    folded = names.groupBy(fold(F.col("name")).alias("plain")).agg(F.min("name").alias("name"))
    rows = with_candidates(df, folded.select("name", "plain"), text, "__near")
    longest_first = F.array_sort("__near", lambda a, b: F.coalesce(
        F.nullif(F.length(b["plain"]) - F.length(a["plain"]), F.lit(0)), F.when(a["plain"] < b["plain"], -1).otherwise(1)))
    quoted: Callable[[Column], Column] = lambda n: F.concat(F.lit(r"\Q"), n["plain"], F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])("), F.array_join(F.transform(longest_first, quoted), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    spelling = F.map_from_entries(F.transform("__near", lambda n: F.struct(n["plain"], n["name"])))
    hits = F.when(F.size("__near") > 0, F.transform(F.regexp_extract_all(text, pattern, 1), lambda m: F.try_element_at(spelling, m)))
    return rows.withColumn(out, F.coalesce(F.array_sort(F.array_distinct(hits)), F.array().cast("array<string>"))).drop("__near")
