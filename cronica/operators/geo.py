"""Geocoding of incident addresses from stored answers of a geocoding service.

The request list holds each distinct address once; answers are parsed with a declared JSON
schema, reduced to the latest answer per address and stored keyed by address, and incidents
pick their coordinates up with an equi-join on the address.  Adaptive execution chooses the
join strategy from the size of the stored answers (broadcast only while they are small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.functions.text import json_object
from cronica.operators.reports import count_rows

COUNTRY_SUFFIX = ",Perú"

GEOCODE_SCHEMA = ("status STRING, results ARRAY<STRUCT<geometry: STRUCT<location: "
                  "STRUCT<lat: DOUBLE, lng: DOUBLE>>>>")

GEOCODE_INCIDENTS_SQL = """
WITH answers AS (
  SELECT address,
         CASE WHEN status = 200 AND try(json_extract_string(body, '$.status')) = 'OK'
                   AND try(json_array_length(body, '$.results')) >= 1
              THEN CAST(try(json_extract(body, '$.results[0].geometry.location.lat')) AS DOUBLE) END AS lat,
         CASE WHEN status = 200 AND try(json_extract_string(body, '$.status')) = 'OK'
                   AND try(json_array_length(body, '$.results')) >= 1
              THEN CAST(try(json_extract(body, '$.results[0].geometry.location.lng')) AS DOUBLE) END AS lng,
         row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rk
  FROM geocode_responses)
SELECT i.news_id, i.direccion || ', ' || i.distrito || ',Perú' AS direccion_completa, a.lat, a.lng
FROM incidents i
LEFT JOIN answers a ON a.address = i.direccion || ', ' || i.distrito || ',Perú' AND a.rk = 1
WHERE i.direccion IS NOT NULL AND i.distrito IS NOT NULL
"""


GEOCODED_SQL = GEOCODE_INCIDENTS_SQL.replace(
    "SELECT i.news_id,", "SELECT i.news_id, i.distrito,")

INCIDENT_MAP_POINTS_SQL = ("SELECT news_id, lat, lng FROM (" + GEOCODE_INCIDENTS_SQL +
                           ") WHERE lat IS NOT NULL AND lng IS NOT NULL")

INCIDENT_DENSITY_GRID_SQL = """
WITH points AS (""" + INCIDENT_MAP_POINTS_SQL + """),
types AS (SELECT DISTINCT news_id, nullif(translate(upper(trim(tipo_delito)), 'ÁÉÍÓÚ', 'AEIOU'), '') AS tipo_delito_norm
          FROM incidents)
SELECT CAST(floor(CAST(CAST(lat AS VARCHAR) AS DECIMAL(24, 15)) * 100) AS INTEGER) AS celda_lat,
       CAST(floor(CAST(CAST(lng AS VARCHAR) AS DECIMAL(24, 15)) * 100) AS INTEGER) AS celda_lng,
       tipo_delito_norm, count(DISTINCT news_id) AS cantidad
FROM points JOIN types USING (news_id) GROUP BY ALL
"""

GEOCODE_COVERAGE_SQL = """
SELECT distrito, count(DISTINCT direccion_completa) AS n_addresses,
       count(DISTINCT CASE WHEN lat IS NOT NULL THEN direccion_completa END) AS n_resolved,
       count(*) AS n_rows,
       count(DISTINCT CASE WHEN lat IS NOT NULL THEN direccion_completa END) / count(DISTINCT direccion_completa)
           AS resolved_share
FROM (""" + GEOCODED_SQL + """) GROUP BY distrito
"""

GEOCODE_REQUESTS_SQL = """
SELECT DISTINCT direccion || ', ' || distrito || ',Perú' AS address,
       'address=' || replace(url_encode(direccion || ', ' || distrito || ',Perú'), '%2F', '/') AS request
FROM incidents WHERE direccion IS NOT NULL AND distrito IS NOT NULL
"""

ADDRESS_HOTSPOTS_SQL = """
SELECT direccion || ', ' || distrito || ',Perú' AS direccion_completa, count(DISTINCT news_id) AS cantidad
FROM incidents WHERE direccion IS NOT NULL AND distrito IS NOT NULL AND direccion <> ''
GROUP BY 1 ORDER BY cantidad DESC, direccion_completa LIMIT 20
"""


def full_address(street: Column, district: Column, country: str = COUNTRY_SUFFIX) -> Column:
    """``"<street>, <district>,Perú"`` with no trimming or case change."""
    return F.concat(street, F.lit(", "), district, F.lit(country))


def full_addresses(df: DataFrame, street: str = "direccion", district: str = "distrito",
                   out: str = "direccion_completa") -> DataFrame:
    """Rows with both street and district present (empty strings pass), with the full address."""
    return (df.where(F.col(street).isNotNull() & F.col(district).isNotNull())
            .withColumn(out, full_address(F.col(street), F.col(district))))


def percent_encode(col: Column) -> Column:
    """Percent-encoded UTF-8 keeping unreserved characters and '/', spaces as %20."""
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def geocode_requests(addressed: DataFrame, template: str = "address={address}",
                     col: str = "direccion_completa") -> DataFrame:
    """One request per distinct address; the template's ``{address}`` gets the encoded address."""
    before, after = template.split("{address}")
    distinct = addressed.select(F.col(col).alias("address")).distinct()
    return distinct.withColumn("request", F.concat(F.lit(before), percent_encode(F.col("address")), F.lit(after)))


def parse_geocodes(responses: DataFrame) -> DataFrame:
    """Coordinates of each answer: the first result when HTTP 200 and JSON status OK, else NULLs."""
    parsed = json_object(F.col("body"), GEOCODE_SCHEMA)
    first = F.get(parsed["results"], 0)["geometry"]["location"]
    ok = (F.col("status") == 200) & (parsed["status"] == F.lit("OK")) & first.isNotNull()
    return responses.select("address", "requested_at", "request_id",
                            F.when(ok, first["lat"]).alias("lat"),
                            F.when(ok, first["lng"]).alias("lng"))


def latest_answers(parsed: DataFrame) -> DataFrame:
    """One answer per address: the latest request, ties by the larger request id.

    ``max_by`` keeps a fixed-size buffer per address and combines map-side.
    """
    order = F.struct("requested_at", "request_id")
    best = F.max_by(F.struct("lat", "lng"), order)
    return (parsed.groupBy("address").agg(best.alias("c"))
            .select("address", F.col("c.lat").alias("lat"), F.col("c.lng").alias("lng")))


def geocode(addressed: DataFrame, answers: DataFrame, col: str = "direccion_completa") -> DataFrame:
    """Attaches lat/lng to each addressed row; an address with no answer gets NULLs."""
    coords = answers.select(F.col("address").alias(col), "lat", "lng")
    return addressed.join(coords, col, "left")


def _spelling(address: Column) -> Column:
    """An address without differences that do not count: case, acute accents and white space."""
    return F.regexp_replace(F.translate(F.lower(address), "áéíóúý\u0301", "aeiouy"), r"(?U)[\s\x{1c}-\x{1f}]+", "")


def _numbers(address: Column) -> Column:
    return F.array_join(F.regexp_extract_all(address, F.lit("([0-9]+)"), 1), " ")


def respelled(wanted: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """(address, direccion_resuelta, ediciones, lat, lng): the nearest known address for each wanted one that has any.

    Near means at most ``most`` edits of one character apart, with the same numbers in the same order; ties go to the
    smaller known address.  Of ``most`` + 1 parts of a known address, one at least must then stand unchanged in
    the wanted one, moved by no more than ``most`` places.  So addresses are joined on their numbers and
    one such part, and only those that meet are compared in full.
    """
    parts = range(most + 1)
    cut = lambda length, i: F.floor(length * i / (most + 1)).cast("int")

    def keyed(length: Column, i: int, text: Column, moved: int = 0) -> Column:
        start, end = cut(length, i), cut(length, i + 1)
        return F.when(start + moved >= 0, F.struct(length.alias("length"), F.lit(i).alias("part"),
                                                   F.substr(text, start + moved + 1, end - start).alias("text")))

    text, size = F.col("spelling"), F.length("spelling")
    filed = (known.where("lat is not null and lng is not null")
             .select(F.col("address").alias("direccion_resuelta"), "lat", "lng", _spelling(F.col("address")).alias("spelling"),
                     _numbers(F.col("address")).alias("numbers"))
             .select("*", F.explode(F.array(*(keyed(size, i, text) for i in parts))).alias("key"))
             .withColumnRenamed("spelling", "other"))
    near = range(-most, most + 1)
    probes = F.array_distinct(F.array_compact(F.array(*(keyed(size + d, i, text, moved) for d in near for i in parts for moved in near))))
    asked = (wanted.select("address", _spelling(F.col("address")).alias("spelling"), _numbers(F.col("address")).alias("numbers"))
             .select("address", "spelling", "numbers", F.explode(probes).alias("key")))
    met = asked.join(filed, ["numbers", "key"]).withColumn("ediciones", F.levenshtein("spelling", "other", most))
    best = F.min(F.struct("ediciones", "direccion_resuelta", "lat", "lng")).alias("best")
    return (met.where("ediciones >= 0").groupBy("address").agg(best)
            .select("address", "best.direccion_resuelta", "best.ediciones", "best.lat", "best.lng"))


def recover_coordinates(addressed: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per address without coordinates, with those of the nearest spelling that has some.

    ``addressed`` are incidents with their full address, ``answers`` the latest answer for every address ever
    asked for.  Addresses whose street is blank are left out.
    """
    found = answers.where("lat is not null").select(F.col("address").alias("direccion_completa"))
    lost = (addressed.join(found, "direccion_completa", "left_anti").groupBy("direccion_completa")
            .agg(F.countDistinct("news_id").alias("n_incidentes"), F.max(F.col("direccion").rlike(r"(?U)[^\s\x{1c}-\x{1f}]")).alias("named"))
            .where("named").drop("named"))
    near = respelled(lost.select(F.col("direccion_completa").alias("address")), answers)
    return (lost.join(near.withColumnRenamed("address", "direccion_completa"), "direccion_completa", "left")
            .select("direccion_completa", "n_incidentes", "direccion_resuelta", "ediciones", "lat", "lng"))


def incident_points(geocoded: DataFrame) -> DataFrame:
    """Map points: located incidents only, repeats kept, no placeholder point."""
    return (geocoded.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("news_id", "lat", "lng"))


def density_grid(located: DataFrame, per_degree: int = 100) -> DataFrame:
    """Distinct incidents per map cell and ``tipo_delito_norm``; a cell is one part in ``per_degree`` of a degree wide.

    Cells follow the decimal digits of a coordinate, so a point on a cell's edge is never moved by
    binary rounding.
    """
    def cell(c: str) -> Column:
        return F.floor(F.col(c).cast("string").cast("decimal(24,15)") * F.lit(per_degree)).cast("int").alias(f"celda_{c}")
    points = located.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (points.select(cell("lat"), cell("lng"), "tipo_delito_norm", "news_id").distinct()
            .groupBy("celda_lat", "celda_lng", "tipo_delito_norm").agg(F.count(F.lit(1)).alias("cantidad")))


def geocode_coverage(addressed: DataFrame, answers: DataFrame) -> DataFrame:
    """Per district as written: distinct addresses, those resolved, rows and resolved share.

    Rows are counted per (district, address) before the join, so a frequent address joins once.
    """
    counted = addressed.groupBy("distrito", "direccion_completa").agg(F.count(F.lit(1)).alias("n"))
    per_address = geocode(counted, answers).withColumn("ok", F.col("lat").isNotNull().cast("int"))
    return (per_address.groupBy("distrito")
            .agg(F.count(F.lit(1)).alias("n_addresses"),
                 F.sum("ok").cast("bigint").alias("n_resolved"),
                 F.sum("n").cast("bigint").alias("n_rows"))
            .withColumn("resolved_share", F.col("n_resolved") / F.col("n_addresses")))


def address_hotspots(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most distinct reports, ties by address ascending."""
    addressed = full_addresses(incidents.where(F.col("direccion") != F.lit("")))
    pairs = addressed.select("direccion_completa", "news_id").distinct()
    counts = count_rows(pairs, ("direccion_completa",))
    return counts.orderBy(F.col("cantidad").desc(), F.col("direccion_completa").asc()).limit(k)


def approx_distinct_addresses(incidents: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct full addresses per district (relative error ``rsd``)."""
    addressed = full_addresses(incidents)
    return (addressed.groupBy("distrito")
            .agg(F.approx_count_distinct("direccion_completa", rsd).cast("bigint").alias("n_est")))
