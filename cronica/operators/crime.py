"""Crime-word filtering, lemmatisation and district tagging.

The crime lexicon (word form -> lemma) and the places list are fixed lookup lists.  Their
size is checked when they are read, and they then travel inside the plan as literal arrays
and maps: every row is filtered or tagged by a JVM expression in its own partition, with no
join and no shuffle, however skewed the articles are.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.text import WORD, fold, fold_text, split_words
from cronica.operators.places import SHORT_LIST, tag_substrings, tag_words
from cronica.sources.tables import small_values

_TRIGGERS_CTE = """
triggers AS (SELECT list(DISTINCT w) AS ws
             FROM (SELECT form AS w FROM crime_lexicon UNION ALL SELECT lemma FROM crime_lexicon)
             WHERE NOT regexp_matches(w, '\\s'))"""

FILTER_CRIME_TITLES_SQL = "WITH" + _TRIGGERS_CTE + """
SELECT news_id, titulo FROM incidents, triggers
WHERE titulo IS NOT NULL AND list_has_any(regexp_split_to_array(titulo, '\\s+'), ws)
"""

FILTER_CRIME_TITLES_NORMALIZED_SQL = r"""
WITH folded AS (SELECT translate(lower(form), 'áéíóúü', 'aeiouu') AS w FROM crime_lexicon
                UNION ALL SELECT translate(lower(lemma), 'áéíóúü', 'aeiouu') FROM crime_lexicon),
triggers AS (SELECT list(DISTINCT w) AS ws FROM folded WHERE regexp_full_match(w, '[\p{L}\p{N}]+'))
SELECT news_id, titulo FROM incidents, triggers
WHERE titulo IS NOT NULL
  AND list_has_any(regexp_extract_all(translate(lower(titulo), 'áéíóúü', 'aeiouu'), '[\p{L}\p{N}]+'), ws)
"""

CRIME_TITLES_WITH_FALLBACK_SQL = r"""
WITH words AS (SELECT titulo, unnest(regexp_split_to_array(titulo, '\s+')) AS w
               FROM (SELECT DISTINCT titulo FROM incidents WHERE titulo IS NOT NULL)),
bare AS (SELECT titulo, w, regexp_replace(lower(w), '[^\p{L}\p{Nd}]+$', '') AS b FROM words),
lemmas AS (SELECT titulo, coalesce(c.lemma, d.lemma, b) AS lemma
           FROM bare LEFT JOIN crime_lexicon c ON c.form = w LEFT JOIN lemma_dictionary d ON d.form = b)
SELECT news_id, titulo FROM incidents
WHERE titulo IN (SELECT titulo FROM lemmas WHERE lemma IN (SELECT lemma FROM crime_lexicon))
"""

CRIME_WORD_FREQUENCY_SQL = """
WITH words AS (SELECT row_number() OVER () AS r, unnest(regexp_split_to_array(titulo, '\\s+')) AS w
               FROM incidents WHERE titulo IS NOT NULL),
m AS (SELECT map(list(form), list(lemma)) AS lx, list(DISTINCT lemma) AS vals FROM crime_lexicon),
hits AS (SELECT r, coalesce(element_at(lx, w)[1], CASE WHEN list_contains(vals, w) THEN w END) AS lemma
         FROM words, m WHERE w <> '')
SELECT lemma, count(*) AS ocurrencias, count(DISTINCT r) AS filas FROM hits WHERE lemma IS NOT NULL GROUP BY lemma
"""

TAG_DISTRICTS_SQL = """
WITH p AS (SELECT list(name) AS names FROM places)
SELECT news_id, list_sort(list_filter(names, lambda n: contains(lower(coalesce(descripcion, '')), lower(n)))) AS ubicacion
FROM incidents, p
"""

# Whole-word tags without look-around: every run of non-letters/digits becomes two spaces, so
# ' name ' (inner spaces doubled) can match consecutive names; alternatives go longest first.
TAG_DISTRICTS_TOKEN_SQL = r"""
WITH p AS (SELECT name, translate(lower(name), 'áéíóúü', 'aeiouu') AS k FROM places),
pat AS (SELECT ' (' || string_agg(replace(k, ' ', '  '), '|' ORDER BY length(k) DESC, k) || ') ' AS re,
               map(list(replace(k, ' ', '  ')), list(name)) AS spelling FROM p),
t AS (SELECT news_id,
             '  ' || regexp_replace(translate(lower(coalesce(descripcion, '')), 'áéíóúü', 'aeiouu'),
                                    '[^\p{L}\p{N}]+', '  ', 'g') || '  ' AS body
      FROM incidents)
SELECT news_id,
       list_sort(list_distinct(list_transform(regexp_extract_all(body, re, 1),
                                              lambda m: element_at(spelling, m)[1]))) AS ubicacion
FROM t, pat
"""

CRIME_ARTICLES_PER_DISTRICT_SQL = "WITH" + _TRIGGERS_CTE + """,
p AS (SELECT list(name) AS names FROM places),
kept AS (SELECT descripcion FROM incidents, triggers
         WHERE titulo IS NOT NULL AND list_has_any(regexp_split_to_array(titulo, '\\s+'), ws)),
tagged AS (SELECT unnest(list_filter(names, lambda n: contains(lower(coalesce(descripcion, '')), lower(n)))) AS distrito
           FROM kept, p)
SELECT distrito, count(*) AS cantidad FROM tagged GROUP BY distrito
"""

LEMMATIZE_TITLES_SQL = """
WITH m AS (SELECT map(list(form), list(lemma)) AS lx FROM crime_lexicon)
SELECT news_id,
       list_transform(list_filter(regexp_split_to_array(titulo, '\\s+'), lambda w: w <> ''),
                      lambda w: coalesce(element_at(lx, w)[1], w)) AS lemmas
FROM incidents, m WHERE titulo IS NOT NULL
"""


def crime_triggers(lexicon: DataFrame, normalize: bool = False) -> list[str]:
    """Single words that mark a crime title: every form and every lemma with no white space.

    With ``normalize`` the words are folded (lower case, no acute accents or diaeresis)
    first, and only those that are still one word of letters and digits remain.
    """
    words = set()
    for form, lemma in small_values(lexicon, ["form", "lemma"]):
        for word in (form, lemma):
            if word is None:
                continue
            if normalize:
                word = fold_text(word)
                if re.fullmatch(r"\w+", word) and "_" not in word:
                    words.add(word)
            elif not re.search(r"\s", word):
                words.add(word)
    return sorted(words)


def _literal_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def has_crime_word(title: Column, triggers: list[str], normalize: bool = False) -> Column:
    """True when a title word equals a trigger; NULL titles give false."""
    words = F.regexp_extract_all(fold(title), F.lit(WORD), 0) if normalize else split_words(title)
    return F.coalesce(F.arrays_overlap(words, _literal_array(triggers)), F.lit(False)) & title.isNotNull()


def filter_crime_titles(df: DataFrame, lexicon: DataFrame, col: str = "titulo",
                        normalize: bool = False) -> DataFrame:
    """Rows whose title holds a crime word of the lexicon; the body is not read."""
    triggers = crime_triggers(lexicon, normalize)
    return df.where(has_crime_word(F.col(col), triggers, normalize))


def lemma_map(lexicon: DataFrame) -> Column:
    pairs = small_values(lexicon, ["form", "lemma"])
    return F.create_map(*chain.from_iterable((F.lit(f), F.lit(l)) for f, l in sorted(pairs)))


def lemmatize(df: DataFrame, lexicon: DataFrame, col: str = "titulo", out: str = "lemmas") -> DataFrame:
    """Each word of the text replaced by its lexicon lemma (one exact lookup), else kept."""
    lemmas = lemma_map(lexicon)
    words = split_words(F.col(col))
    return df.withColumn(out, F.transform(words, lambda w: F.coalesce(F.try_element_at(lemmas, w), w)))


def lemmatize_with_fallback(df: DataFrame, lexicon: DataFrame, fallback: DataFrame, col: str = "titulo",
                            out: str = "lemmas") -> DataFrame:
    """Lemmas from the lexicon, else from a large form-to-lemma table, else the word itself.

    The fallback table may be a whole-language dictionary, so it is joined rather than
    inlined: the distinct texts are split into (position, word) rows, joined with the table
    (adaptive execution broadcasts it only while it is small), regrouped in word order and
    joined back by text.  Equal texts share one result; a very frequent text is split by
    adaptive skew handling on the way back.
    """
    lemmas = lemma_map(lexicon)
    forms = fallback.select(F.col("form").alias("__w"), F.col("lemma").alias("__fallback")).dropDuplicates(["__w"])
    texts = df.select(F.col(col).alias("__text")).where(F.col("__text").isNotNull()).distinct()
    words = texts.select("__text", F.posexplode(split_words(F.col("__text"))).alias("__pos", "__w"))
    looked = (words.join(forms, "__w", "left")
              .withColumn("__lemma", F.coalesce(F.try_element_at(lemmas, F.col("__w")), F.col("__fallback"),
                                                F.col("__w"))))
    regrouped = (looked.groupBy("__text")
                 .agg(F.sort_array(F.collect_list(F.struct("__pos", "__lemma"))).alias("__pairs"))
                 .select("__text", F.col("__pairs.__lemma").alias(out)))
    joined = df.join(regrouped, df[col].eqNullSafe(regrouped["__text"]), "left").drop("__text")
    empty = F.array().cast("array<string>")
    return joined.withColumn(out, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.coalesce(out, empty)))


def filter_with_fallback(df: DataFrame, lexicon: DataFrame, fallback: DataFrame, col: str = "titulo") -> DataFrame:
    """Rows whose title has a word with a crime lemma, by the lexicon or else by a whole-language table.

    A word that is no lexicon form is lower-cased and loses the punctuation at its end; its lemma is
    the table's, or the word itself.  The table is searched once for the forms of crime lemmas, which
    are few, so the rows need no join.  Rows with a NULL title go; repeated rows stay.
    """
    crimes = lexicon.select("lemma").where(F.col("lemma").isNotNull()).distinct()
    of_crimes = fallback.join(crimes, "lemma", "left_semi").select("form")
    unlisted = crimes.join(fallback, crimes["lemma"] == fallback["form"], "left_anti").select(F.col("lemma").alias("form"))
    triggers = sorted({r[0] for r in small_values(of_crimes.union(unlisted), ["form"])})
    forms = sorted({r[0] for r in small_values(lexicon, ["form"]) if r[0] is not None})
    words = split_words(F.col(col))
    bare = F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"[^\p{L}\p{Nd}]+$", ""))
    return df.where(F.arrays_overlap(words, _literal_array(forms)) | F.arrays_overlap(bare, _literal_array(triggers)))


def crime_word_frequency(df: DataFrame, lexicon: DataFrame, col: str = "titulo") -> DataFrame:
    """How often each crime lemma appears among title words, and in how many rows.

    Words are looked up exactly (one lexicon lookup, as in :func:`lemmatize`); a word
    counts when it is a lexicon form or already one of the lexicon's lemmas.
    """
    lemmas = lemma_map(lexicon)
    values = _literal_array(sorted({l for _, l in small_values(lexicon, ["form", "lemma"])}))
    found = F.transform(split_words(F.col(col)), lambda w: F.coalesce(
        F.try_element_at(lemmas, w), F.when(F.array_contains(values, w), w)))
    per_row = df.where(F.col(col).isNotNull()).select(F.filter(found, lambda l: l.isNotNull()).alias("__l"))
    # One row per (title, lemma) with its count in that title, so no row id is needed.
    pairs = per_row.select(F.explode(F.array_distinct("__l")).alias("lemma"), "__l").select(
        "lemma", F.size(F.filter("__l", lambda x: x == F.col("lemma"))).alias("n"))
    return pairs.groupBy("lemma").agg(F.sum("n").alias("ocurrencias"), F.count(F.lit(1)).alias("filas"))


def _place_names(places: DataFrame, col: str = "name") -> list[str] | None:
    """The names of a short place list, sorted; None for a list that has to be joined."""
    rows = places.select(col).limit(SHORT_LIST + 1).collect()
    return None if len(rows) > SHORT_LIST else sorted(r[0] for r in rows)


def tag_districts(df: DataFrame, places: DataFrame, col: str = "descripcion",
                  out: str = "ubicacion") -> DataFrame:
    """Every place whose lower-cased name is a substring of the lower-cased text.

    Each place appears once, in its list spelling, sorted by code point; NULL text or no
    match gives an empty array.  The text is lower-cased once in its own projection (which
    the optimizer keeps, as many tests use it), then one generated ``contains`` per place;
    the whole projection is compiled code with no lambda.  Long lists go through an index of
    letter runs instead (see ``places``).
    """
    names = _place_names(places)
    if names is None:
        return tag_substrings(df, places.select("name"), col, out)
    lowered = df.withColumn("__lowered", F.lower(F.coalesce(F.col(col), F.lit(""))))
    none = F.array().cast("array<string>")
    hits = [F.when(F.contains(F.col("__lowered"), F.lit(n.lower())), F.array(F.lit(n))).otherwise(none)
            for n in names]
    # Names are tested in code-point order, so the concatenation is already sorted.
    tags = F.concat(*hits) if hits else none
    return lowered.withColumn(out, tags).drop("__lowered")


def place_pattern(names: list[str]) -> str:
    """One regular expression matching any folded name as a whole word, longest name first."""
    alternatives = sorted({fold_text(n) for n in names}, key=lambda n: (-len(n), n))
    body = "|".join(re.escape(n).replace("\\ ", " ") for n in alternatives)
    return rf"(?<![\p{{L}}\p{{N}}])({body})(?![\p{{L}}\p{{N}}])"


def tag_districts_token(df: DataFrame, places: DataFrame, col: str = "descripcion",
                        out: str = "ubicacion") -> DataFrame:
    """Places named as whole words, scanning left to right and taking the longest name.

    Body and names are folded (lower case, no acute accents or diaeresis, ñ kept), so
    'RIO SECO' finds 'Río Seco' while 'tesoro' finds nothing and 'San Juan de Lomas' does
    not also yield 'Lomas'.  One regular-expression pass per row does the scan.  Long lists go
    through an index of letter runs first (see ``places``).
    """
    names = _place_names(places)
    if names is None:
        return tag_words(df, places.select("name"), col, out)
    folded = {fold_text(n): n for n in reversed(names)}  # of names that fold alike, the first stands
    spelling = F.create_map(*chain.from_iterable((F.lit(f), F.lit(n)) for f, n in folded.items()))
    text = fold(F.coalesce(F.col(col), F.lit("")))
    matches = F.regexp_extract_all(text, F.lit(place_pattern(names)), 1)
    tagged = F.transform(matches, lambda m: F.try_element_at(spelling, m))
    return df.withColumn(out, F.array_sort(F.array_distinct(tagged)))


def join_locations(col: Column, sep: str = ",") -> Column:
    """The place array as one string; an empty array gives ''."""
    return F.concat_ws(sep, col)


def crime_articles_per_district(tagged_crime_rows: DataFrame, col: str = "ubicacion") -> DataFrame:
    """Rows per place named, a row naming two places counting for both."""
    return (tagged_crime_rows.select(F.explode(col).alias("distrito"))
            .groupBy("distrito").agg(F.count(F.lit(1)).alias("cantidad")))
