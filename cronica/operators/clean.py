"""Cleaning of the incident table and the reports built on clean incidents.

Clean incidents have one row per news id, a normalised crime label, the district spelled
as in the places list, and a parsed publication date.  The places list is a fixed lookup
list, so the district lookup is a literal map inside the projection: no join, no shuffle.
De-duplication by news id is a hash aggregate with a map-side partial step, so repeated
copies collapse before the shuffle even when one report is copied many times.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cronica.functions.dates import parse_publication_date, utc_date
from cronica.functions.text import fold, fold_text, normalize_label
from cronica.sources.tables import small_values

CLEAN_COLUMNS = ["news_id", "tipo_delito_norm", "distrito_norm", "fecha"]

# Clean incidents in SQL: one row per news id, label and district normalised, date parsed.
CLEAN_INCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (news_id) news_id, tipo_delito, distrito, fecha_publicacion, ingested_at
           FROM incidents),
p AS (SELECT name, translate(lower(name), 'áéíóúü', 'aeiouu') AS k FROM places),
n AS (SELECT d.news_id, translate(upper(trim(d.tipo_delito)), 'ÁÉÍÓÚ', 'AEIOU') AS t, p.name AS distrito_norm,
             CASE WHEN regexp_matches(d.fecha_publicacion, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                  THEN CAST(try_strptime(d.fecha_publicacion, '%d/%m/%Y') AS DATE)
                  WHEN regexp_matches(d.fecha_publicacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(d.fecha_publicacion, 1, 10), '%Y-%m-%d') AS DATE) END AS fecha
      FROM d LEFT JOIN p ON p.k = translate(lower(trim(d.distrito)), 'áéíóúü', 'aeiouu'))
SELECT news_id, CASE WHEN t <> '' THEN t END AS tipo_delito_norm, distrito_norm, fecha FROM n
"""


def _over_clean(select: str) -> str:
    return "WITH clean AS (" + CLEAN_INCIDENTS_SQL + ")\n" + select


YEARLY_COUNTS_BY_TYPE_SQL = _over_clean("""
SELECT CAST(year(fecha) AS INTEGER) AS anio, tipo_delito_norm, count(*) AS cantidad
FROM clean WHERE fecha IS NOT NULL GROUP BY 1, 2
""")

MONTHLY_COUNTS_BY_DISTRICT_SQL = _over_clean("""
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, distrito_norm, count(*) AS cantidad
FROM clean WHERE fecha IS NOT NULL GROUP BY 1, 2
""")

TYPE_SHARE_BY_DISTRICT_SQL = _over_clean("""
SELECT distrito_norm, tipo_delito_norm, count(*) AS cantidad,
       count(*) / sum(count(*)) OVER (PARTITION BY distrito_norm) AS share
FROM clean WHERE distrito_norm IS NOT NULL AND tipo_delito_norm IS NOT NULL GROUP BY 1, 2
""")

TOP_TYPES_PER_DISTRICT_SQL = _over_clean("""
SELECT distrito_norm, CAST(rk AS INTEGER) AS rank, tipo_delito_norm, cantidad FROM (
  SELECT distrito_norm, tipo_delito_norm, count(*) AS cantidad,
         row_number() OVER (PARTITION BY distrito_norm ORDER BY count(*) DESC, tipo_delito_norm) AS rk
  FROM clean WHERE distrito_norm IS NOT NULL AND tipo_delito_norm IS NOT NULL GROUP BY 1, 2)
WHERE rk <= 3
""")

DISTRICT_YEAR_MATRIX_SQL = _over_clean("""
SELECT distrito_norm,
       count(*) FILTER (WHERE year(fecha) = 2019) AS y2019, count(*) FILTER (WHERE year(fecha) = 2020) AS y2020,
       count(*) FILTER (WHERE year(fecha) = 2021) AS y2021, count(*) FILTER (WHERE year(fecha) = 2022) AS y2022,
       count(*) FILTER (WHERE year(fecha) = 2023) AS y2023, count(*) FILTER (WHERE year(fecha) = 2024) AS y2024
FROM clean WHERE distrito_norm IS NOT NULL AND fecha IS NOT NULL GROUP BY 1
""")

LATE_INCIDENTS_SQL = """
WITH clean AS (""" + CLEAN_INCIDENTS_SQL + """),
arrivals AS (SELECT DISTINCT ON (news_id) news_id, ingested_at FROM incidents)
SELECT c.news_id, c.fecha, a.ingested_at,
       CAST(CAST(timezone('UTC', a.ingested_at) AS DATE) - c.fecha AS INTEGER) AS dias_retraso
FROM clean c JOIN arrivals a USING (news_id)
WHERE c.fecha IS NOT NULL AND CAST(timezone('UTC', a.ingested_at) AS DATE) - c.fecha > 30
"""


def place_lookup(places: DataFrame, col: str = "name"):
    """A literal map from the folded place name to its spelling in the list."""
    names = sorted(r[0] for r in small_values(places, [col]))
    folded: dict[str, str] = {}
    for name in names:
        folded.setdefault(fold_text(name), name)
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in folded.items()))


def normalize_incidents(incidents: DataFrame, places: DataFrame) -> DataFrame:
    """Adds the normalised label, district and date to every incident row (no de-duplication)."""
    lookup = place_lookup(places)
    return (incidents
            .withColumn("tipo_delito_norm", normalize_label(F.col("tipo_delito")))
            .withColumn("distrito_norm", F.try_element_at(lookup, fold(F.trim(F.col("distrito")))))
            .withColumn("fecha", parse_publication_date(F.col("fecha_publicacion"))))


def clean_incidents(incidents: DataFrame, places: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per news id with its normalised label, district and date.

    Rows that share a news id are copies, so any one of them stands for the report.
    ``keep`` names extra source columns to carry along.
    """
    extra = keep or []
    cols = ["news_id", "tipo_delito", "distrito", "fecha_publicacion", *extra]
    deduped = incidents.select(*cols).distinct()
    return normalize_incidents(deduped, places).select(*CLEAN_COLUMNS, *extra)


def quarantine_reason():
    """Why a clean row cannot be used for district or date reports, else NULL."""
    return (F.when(F.col("distrito_norm").isNull() & F.col("fecha").isNull(), F.lit("district and date"))
            .when(F.col("distrito_norm").isNull(), F.lit("district"))
            .when(F.col("fecha").isNull(), F.lit("date")))


def quarantined(rows: DataFrame) -> DataFrame:
    """Clean rows (with raw ``distrito`` and ``fecha_publicacion``) whose district or date
    cannot be read, with the reason."""
    return (rows.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("news_id", "distrito", "fecha_publicacion", "reason"))


def split_clean(incidents: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows, and the rows whose district or date cannot be read with the raw values."""
    rows = clean_incidents(incidents, places, keep=["distrito", "fecha_publicacion"])
    return rows.select(*CLEAN_COLUMNS), quarantined(rows)


def yearly_counts_by_type(clean: DataFrame) -> DataFrame:
    """Distinct incidents per parsed year and normalised label (NULL label a group)."""
    return (clean.where(F.col("fecha").isNotNull())
            .groupBy(F.year("fecha").alias("anio"), "tipo_delito_norm")
            .agg(F.count(F.lit(1)).alias("cantidad")))


def monthly_counts_by_district(clean: DataFrame) -> DataFrame:
    """Distinct incidents per month (its first day) and normalised district."""
    return (clean.where(F.col("fecha").isNotNull())
            .groupBy(F.trunc("fecha", "month").alias("mes"), "distrito_norm")
            .agg(F.count(F.lit(1)).alias("cantidad")))


def type_counts_by_district(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("distrito_norm").isNotNull() & F.col("tipo_delito_norm").isNotNull())
            .groupBy("distrito_norm", "tipo_delito_norm")
            .agg(F.count(F.lit(1)).alias("cantidad")))


def type_share_by_district(clean: DataFrame) -> DataFrame:
    """Share of each label within its district; the window runs over the small aggregate."""
    counts = type_counts_by_district(clean)
    total = F.sum("cantidad").over(Window.partitionBy("distrito_norm"))
    return counts.withColumn("share", F.col("cantidad") / total)


def top_types_per_district(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent labels per district, ties by label ascending, ranked from 1."""
    counts = type_counts_by_district(clean)
    order = Window.partitionBy("distrito_norm").orderBy(F.col("cantidad").desc(),
                                                        F.col("tipo_delito_norm").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("distrito_norm", "rank", "tipo_delito_norm", "cantidad"))


def district_year_matrix(clean: DataFrame, years: range = range(2019, 2025)) -> DataFrame:
    """Districts as rows, one column per year with its distinct incidents (0 when none).

    The years are given, so the pivot needs no extra pass to find its columns.
    """
    rows = clean.where(F.col("distrito_norm").isNotNull() & F.col("fecha").isNotNull())
    pivot = (rows.withColumn("anio", F.year("fecha"))
             .groupBy("distrito_norm")
             .pivot("anio", list(years))
             .agg(F.count(F.lit(1))))
    return pivot.select("distrito_norm", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}")
                                           for y in years])


def late_incidents(clean_with_arrival: DataFrame, days: int = 30) -> DataFrame:
    """Reports that landed more than ``days`` days (UTC dates) after publication.

    Takes clean incidents that kept ``ingested_at`` (copies share it), so one
    de-duplication serves both the date and the arrival time.
    """
    delay = F.datediff(utc_date(F.col("ingested_at")), F.col("fecha"))
    return (clean_with_arrival.where(F.col("fecha").isNotNull())
            .withColumn("dias_retraso", delay.cast("int"))
            .where(F.col("dias_retraso") > days)
            .select("news_id", "fecha", "ingested_at", "dias_retraso"))
