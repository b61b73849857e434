"""Source divergence audit: how far the words of each source are from those of the others.

Texts repeat a lot, within a source and across sources.  So equal texts of a language become one row first, with
the number of copies in each source; that text is cut into terms once, and its counts are added
once per source, weighted by the copies.

Two sources are compared over all terms of their language, but most terms are missing from most
sources.  What a missing term contributes depends only on the other source's count of it.  So every
source keeps a histogram of its counts, pairs of sources start from the sum over both
histograms as if they shared no term, and only terms that both have correct it.  All arithmetic is
on whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import ship_package, stored

# What a term's probability is multiplied with.
UNIT = 1_000_000_000
# Terms counted by one task before it passes its counts on.
HELD = 500_000
# Letters and every byte of non-ASCII characters, A-Z in lower case; all else is a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
GROUP = ["lang", "source"]


def collapsed(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, text, copies): each text once per language, with (source, n) for every source that has it.

    Nulls count as empty strings.  Copies are counted by a digest of the text, so the texts themselves are
    exchanged once, after copies on the same executor have been merged.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    rows = rows.withColumn("mark", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "mark", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "mark").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return rows.groupBy("lang", "mark").agg(F.first("text").alias("text")).join(copies, ["lang", "mark"]).drop("mark")


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over collapsed texts: occurrences of each term, and documents that have it."""
    ship_package(texts.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, dict[bytes, list[int]]] = defaultdict(dict)
        size = 0
        for batch in batches:
            for lang, text, copies in zip(*batch.columns):
                own: dict[bytes, int] = defaultdict(int)
                for term in text.as_py().encode("utf-8", "surrogatepass").translate(LETTERS).split(b" "):
                    own[term] += 1
                own.pop(b"", None)
                for copy in copies.as_py():
                    n, into = copy["n"], held[lang.as_py(), copy["source"]]
                    size -= len(into)
                    for term, count in own.items():
                        total = into.get(term)
                        if total:
                            total[0] += count * n
                            total[1] += n
                        else:
                            into[term] = [count * n, n]
                    size += len(into)
                    if size > HELD:
                        yield from passed(held)
                        size = 0
        yield from passed(held)

    def passed(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in held.items():
            n, docs = zip(*terms.values()) if terms else ((), ())
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names)
        held.clear()

    names = ["lang", "source", "term", "n", "docs"]
    return (texts.select("lang", "text", "copies").mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact for counts of any size."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", wide(F.lit(UNIT)) * (count + 2).cast("decimal(19,0)"), wide(total + 2 * terms))


def _gap(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / (p + q))"""
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): distances between sources, and the terms that mark a source.

    A language keeps the terms that at least ``least`` of its documents have.  Part ``pair`` lists
    every other source of the language, part ``term`` the ``top`` terms that a source has more often than its
    language.  Both are ranked by falling value, ties by the item's bytes.

    Null texts, languages and sources count as empty ones; a group without terms still takes part in
    pairs; repeated rows count as often as they occur; texts are read whole at any length; other
    columns of ``docs`` are not read; an empty table gives an empty result.
    """
    groups = docs.groupBy(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).agg(F.count("*").alias("rows"))
    counts = stored(term_counts(collapsed(docs, lang, source, text)), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    held = stored(counts.join(kept.select("lang", "term", "lang_n"), ["lang", "term"]), "held-terms")
    zero = F.lit(0).cast("long")
    sizes = (groups.join(held.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(langs, "lang", "left")
             .select(*GROUP, *(F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total"))))
    # p of a term that the source lacks; without terms nothing is ever compared.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(1)
    sizes = stored(sizes.withColumn("absent", absent), "source-sizes")
    shares = stored(held.join(sizes, GROUP).select(
        *GROUP, "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "shares")

    by_value = [F.desc("value"), F.asc("item")]
    marks = (shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*by_value))).where(F.col("rank") <= top))
    pairs = (pair_distances(sizes, shares).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
             .withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*by_value))))
    return pairs.union(marks)


def pair_distances(sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language, both ways round.

    ``sizes`` has (lang, source, terms, absent), ``shares`` has (lang, source, term, p).
    """
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "absent", "other_absent"))
    others = sizes.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = sizes.select(*GROUP, "terms", "absent").join(others, "lang").where("source <> other")
    # As if the two shared no term: terms with the same p contribute the same.
    histogram = shares.groupBy(*GROUP, "p").agg(F.count("*").alias("n"))
    alone = (histogram.join(pairs, GROUP).groupBy(*GROUP, "other")
             .agg(F.sum(F.col("n") * (_gap(p, q0) - _gap(p0, q0))).alias("value")))
    # Terms that both have; terms with the same shares in the same sources are compared once.
    alike = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p"))).alias("own"))
             .where(F.size("own") > 1).groupBy("lang", "own").agg(F.count("*").alias("n")))
    both = (alike.select("lang", "own", "n", F.posexplode("own").alias("at", "one"))
            .select("lang", "n", "one", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("two"))
            .groupBy("lang", F.col("one.source").alias("source"), F.col("two.source").alias("other"), F.col("one.p").alias("p"), F.col("two.p").alias("q"))
            .agg(F.sum("n").alias("n")))
    shared = (both.join(pairs, [*GROUP, "other"])
              .groupBy(*GROUP, "other").agg(F.sum(F.col("n") * (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0))).alias("value")))
    turned = lambda d: d.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    base = pairs.select(*GROUP, "other", (F.col("terms") * _gap(p0, q0)).alias("value"))
    parts = base.union(alone).union(turned(alone)).union(shared).union(turned(shared))
    return parts.groupBy(*GROUP, "other").agg(F.sum("value").alias("value"))
