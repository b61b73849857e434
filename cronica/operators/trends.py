"""Months with unusually many crimes, and one profile line per district, from clean incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cronica.operators.clean import CLEAN_INCIDENTS_SQL
from cronica.operators.geo import GEOCODE_INCIDENTS_SQL

CRIME_ALERTS_SQL = """
WITH clean AS (""" + CLEAN_INCIDENTS_SQL + """),
counts AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, distrito_norm, tipo_delito_norm, count(*) AS cantidad
           FROM clean WHERE fecha IS NOT NULL AND distrito_norm IS NOT NULL AND tipo_delito_norm IS NOT NULL GROUP BY ALL),
starts AS (SELECT distrito_norm, min(mes) AS inicio FROM counts GROUP BY 1),
history AS (SELECT c.mes, c.distrito_norm, c.tipo_delito_norm, c.cantidad, coalesce(p.cantidad, 0) AS antes
            FROM counts c CROSS JOIN range(1, 13) AS r(k)
            LEFT JOIN counts p ON p.distrito_norm = c.distrito_norm AND p.tipo_delito_norm = c.tipo_delito_norm
                               AND p.mes = CAST(c.mes - to_months(CAST(k AS INTEGER)) AS DATE))
SELECT mes, distrito_norm, tipo_delito_norm, cantidad, avg(antes) AS media, stddev_pop(antes) AS desviacion
FROM history JOIN starts USING (distrito_norm)
WHERE mes >= inicio + INTERVAL 12 MONTH
GROUP BY mes, distrito_norm, tipo_delito_norm, cantidad
HAVING cantidad >= 3 AND cantidad > avg(antes) + 2 * stddev_pop(antes) + 1e-9
"""

DISTRICT_CRIME_PROFILE_SQL = """
WITH clean AS (""" + CLEAN_INCIDENTS_SQL + """),
located AS (SELECT DISTINCT news_id, lat, lng FROM (""" + GEOCODE_INCIDENTS_SQL + """) WHERE lat IS NOT NULL AND lng IS NOT NULL),
types AS (SELECT distrito_norm, tipo_delito_norm,
                 row_number() OVER (PARTITION BY distrito_norm ORDER BY count(*) DESC, tipo_delito_norm) AS rk
          FROM clean WHERE tipo_delito_norm IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT distrito_norm, count(*) AS n_total, count(*) FILTER (WHERE year(fecha) = 2024) AS n_anio,
                  count(*) FILTER (WHERE year(fecha) = 2023) AS n_anterior, count(lat) AS n_ubicados,
                  avg(lat) AS lat_media, avg(lng) AS lng_media
           FROM clean LEFT JOIN located USING (news_id) GROUP BY 1)
SELECT p.name AS distrito, coalesce(n_total, 0) AS n_total, coalesce(n_anio, 0) AS n_anio,
       coalesce(n_anterior, 0) AS n_anterior,
       CASE WHEN n_anterior > 0 THEN (n_anio - n_anterior) / n_anterior END AS cambio,
       t.tipo_delito_norm AS tipo_principal, coalesce(n_ubicados, 0) AS n_ubicados, lat_media, lng_media
FROM places p LEFT JOIN totals ON totals.distrito_norm = p.name
LEFT JOIN types t ON t.distrito_norm = p.name AND t.rk = 1
"""


def crime_alerts(clean: DataFrame, months: int = 12, least: int = 3) -> DataFrame:
    """Months in which a district had far more crimes of one type than in the ``months`` before.

    Far more means at least ``least``, and more than the mean plus two standard deviations of the counts before;
    months without a crime count as 0.  The comparison is made in whole numbers, so equality is
    never taken for more.  A district's first ``months`` months give no alert.
    """
    month = F.year("fecha") * 12 + F.month("fecha")
    counts = (clean.dropna(subset=["fecha", "distrito_norm", "tipo_delito_norm"])
              .groupBy(F.trunc("fecha", "month").alias("mes"), month.alias("month"), "distrito_norm", "tipo_delito_norm")
              .agg(F.count("*").alias("cantidad")))
    before = Window.partitionBy("distrito_norm", "tipo_delito_norm").orderBy("month").rangeBetween(-months, -1)
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("cantidad"), F.col("cantidad") * F.col("cantidad")))
    start = F.min("month").over(Window.partitionBy("distrito_norm"))
    # Both sides of the comparison times ``months``.
    above, spread = F.col("cantidad") * months - F.col("total"), F.col("squares") * months - F.col("total") * F.col("total")
    return (counts.select("*", total.alias("total"), squares.alias("squares"), start.alias("start"))
            .where((F.col("month") - F.col("start") >= months) & (F.col("cantidad") >= least)
                   & (above > 0) & (above * above > spread * 4))
            .select("mes", "distrito_norm", "tipo_delito_norm", "cantidad", (F.col("total") / months).alias("media"),
                    (F.sqrt(spread) / months).alias("desviacion")))


def district_profile(located: DataFrame, places: DataFrame, year: int) -> DataFrame:
    """One row per place: incidents in all, in ``year`` and the year before, main type and centre.

    ``located`` are clean incidents with lat and lng, NULL where unknown.  Incidents are counted by district and
    type first, so only those few counts meet the places.
    """
    found = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    counts = (located.where("distrito_norm is not null").groupBy("distrito_norm", "tipo_delito_norm")
              .agg(F.count("*").alias("n"), F.count_if(F.year("fecha") == year).alias("now"),
                   F.count_if(F.year("fecha") == year - 1).alias("before"), F.count_if(found).alias("found"),
                   *(F.sum(F.when(found, F.col(c))).alias(c) for c in ("lat", "lng"))))
    main = F.min(F.when(F.col("tipo_delito_norm").isNotNull(), F.struct((-F.col("n")).alias("n"), "tipo_delito_norm")))
    totals = counts.groupBy(F.col("distrito_norm").alias("distrito")).agg(
        *(F.sum(c).alias(c) for c in ("n", "now", "before", "found", "lat", "lng")), main.alias("main"))
    whole = lambda c: F.coalesce(c, F.lit(0)).alias
    return (places.select(F.col("name").alias("distrito")).join(totals, "distrito", "left")
            .select("distrito", whole("n")("n_total"), whole("now")("n_anio"), whole("before")("n_anterior"),
                    F.try_divide(F.col("now") - F.col("before"), "before").alias("cambio"),
                    F.col("main.tipo_delito_norm").alias("tipo_principal"), whole("found")("n_ubicados"),
                    F.try_divide("lat", "found").alias("lat_media"), F.try_divide("lng", "found").alias("lng_media")))
