"""Reports over the incident table as stored: counts, class balance, top-k and slices.

These work on labels and districts exactly as written (no cleaning), which is what the
analytics team charts.  All counts are partial aggregates map-side followed by one shuffle
on the grouping key, so a hot label or district collapses before it crosses the network.
Each SQL constant states the same result over tables registered under their own names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cronica.operators.sequence import key_ranges

COUNT_INCIDENTS_SQL = "SELECT count(*) AS cantidad FROM incidents"

CRIME_TYPES_SQL = "SELECT DISTINCT tipo_delito FROM incidents"

COUNT_BY_TYPE_SQL = """
SELECT tipo_delito, count(*) AS cantidad FROM incidents GROUP BY tipo_delito
"""

COUNT_BY_TYPE_DISTRICT_SQL = """
SELECT tipo_delito, distrito, count(*) AS cantidad
FROM incidents GROUP BY tipo_delito, distrito
ORDER BY tipo_delito ASC NULLS FIRST, cantidad DESC, distrito ASC NULLS FIRST
"""

COUNT_BY_YEAR_SQL = """
SELECT substring(fecha_publicacion, 7, 4) AS anio, count(*) AS cantidad_delitos
FROM incidents WHERE fecha_publicacion IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

TOP_CRIME_TYPES_SQL = """
SELECT tipo_delito, count(*) AS cantidad FROM incidents GROUP BY tipo_delito
ORDER BY cantidad DESC, tipo_delito ASC NULLS LAST LIMIT 5
"""

SLICE_INCIDENTS_SQL = """
SELECT rn, news_id, titulo, descripcion, fecha_publicacion, tipo_delito, distrito, direccion
FROM (SELECT row_number() OVER (ORDER BY news_id) AS rn, * FROM incidents)
WHERE rn > 1000 AND rn <= 2000
"""

DESCRIBE_TABLE_SQL = """
SELECT column_name AS col_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS ordinal
FROM information_schema.columns WHERE table_name = 'incidents'
"""

SAMPLE_INCIDENTS_SQL = """
SELECT DISTINCT news_id, titulo, tipo_delito FROM incidents
WHERE CAST(('0x' || substr(md5('muestra:' || CAST(news_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 = 0
"""


def select_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Keeps and renames columns, reading nested struct fields by path: {"result.titulo": "titulo"}."""
    return df.select(*[F.col(path).alias(name) for path, name in fields.items()])


def count_rows(df: DataFrame, by: tuple[str, ...] = (), name: str = "cantidad") -> DataFrame:
    """Rows per group (or one row for the whole table); NULL keys form groups."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def crime_types(incidents: DataFrame, col: str = "tipo_delito") -> DataFrame:
    """Distinct crime labels exactly as written; NULL is one value."""
    return incidents.select(col).distinct()


def count_by_type(incidents: DataFrame, col: str = "tipo_delito") -> DataFrame:
    """Class balance: rows per label as written, repeated rows counted."""
    return count_rows(incidents, (col,))


def count_by_type_district(incidents: DataFrame) -> DataFrame:
    """Rows per (type, district) as written, ordered for a stacked bar chart.

    Type ascending, then count descending; equal counts fall back to the district name.
    """
    counts = count_rows(incidents, ("tipo_delito", "distrito"))
    return counts.orderBy(F.col("tipo_delito").asc_nulls_first(), F.col("cantidad").desc(),
                          F.col("distrito").asc_nulls_first())


def count_by_year(incidents: DataFrame, col: str = "fecha_publicacion") -> DataFrame:
    """Rows per year, the year being characters 7-10 of the date text (no parsing)."""
    return (incidents.where(F.col(col).isNotNull())
            .groupBy(F.substring(col, 7, 4).alias("anio"))
            .agg(F.count(F.lit(1)).alias("cantidad_delitos"))
            .orderBy("anio"))


def top_crime_types(incidents: DataFrame, k: int = 5, col: str = "tipo_delito") -> DataFrame:
    """The k most frequent labels; ties by label ascending with NULL last.

    The sort over the small aggregate becomes a single top-k (TakeOrderedAndProject).
    """
    counts = count_by_type(incidents, col)
    return counts.orderBy(F.col("cantidad").desc(), F.col(col).asc_nulls_last()).limit(k)


def slice_rows(df: DataFrame, order_by: list[str], offset: int, limit: int, pieces: int = 100) -> DataFrame:
    """Rows offset+1 .. offset+limit of a total order, numbered from 1 as ``rn``.

    The first ordering column, which has no NULLs, is cut into ranges and their rows are counted.
    Only the ranges that hold the slice are cut again, until little more than the slice is left
    to sort; the range filters reach the scan.
    """
    before, rows = 0, df
    while True:
        ranges = key_ranges(rows, order_by[0], pieces)
        sizes = rows.agg(*(F.count(F.when(r, 1)) for r in ranges)).first()
        starts = [before + sum(sizes[:i]) for i in range(len(sizes))]
        wanted = [i for i, start in enumerate(starts) if start < offset + limit and start + sizes[i] > offset]
        if not wanted:
            return df.limit(0).withColumn("rn", F.lit(0).cast("bigint"))
        left = sum(sizes[i] for i in wanted)
        rows, before = rows.where(reduce(lambda a, b: a | b, (ranges[i] for i in wanted))), starts[wanted[0]]
        if left <= 2 * limit or left == sum(sizes):
            break
    numbered = rows.withColumn("rn", (F.row_number().over(Window.orderBy(*order_by)) + before).cast("bigint"))
    return numbered.where((F.col("rn") > offset) & (F.col("rn") <= offset + limit))


def slice_incidents(incidents: DataFrame, offset: int = 1000, limit: int = 1000) -> DataFrame:
    cols = ["news_id", "titulo", "descripcion", "fecha_publicacion", "tipo_delito", "distrito",
            "direccion"]
    return slice_rows(incidents.select(*cols), ["news_id"], offset, limit).select("rn", *cols)


def hash_bucket(key, salt: str, buckets: int = 100):
    """Bucket of a key: the first 8 hex digits of MD5(salt + key) as an unsigned number, mod n.

    Depends on the key alone, so the bucket never changes with partitioning or re-runs.
    """
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def sample_incidents(incidents: DataFrame, salt: str = "muestra:", percent: int = 1) -> DataFrame:
    """A reproducible sample of distinct reports: about ``percent`` in 100 news ids."""
    picked = incidents.where(hash_bucket(F.col("news_id"), salt) < percent)
    return picked.select("news_id", "titulo", "tipo_delito").distinct()


def describe_columns(df: DataFrame) -> list[tuple[str, str, int]]:
    """Column name, Spark SQL type name and 1-based position of every column."""
    return [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]


def approx_length_quantiles(incidents: DataFrame, col: str = "descripcion", by: str = "tipo_delito",
                            probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of text length in characters per group (NULL a group).

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy) and
    merges sketches map-side, so a hot group never holds its rows in memory.
    """
    quantiles = F.percentile_approx(F.length(col), list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    agg = incidents.groupBy(by).agg(quantiles.alias("q"))
    return agg.select(by, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
