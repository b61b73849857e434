"""Jobs over the labelled incident table: reports, cleaning, geocoding and text tags.

Each job takes a session and the folder holding the stored tables and returns a DataFrame.
Jobs that must keep a result (clean incidents, parsed geocoder answers) write it under the
shared folder of the session and return a scan of what they wrote, which also cuts the
lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.functions.dates import parse_publication_date
from cronica.functions.text import normalize_label
from cronica.operators import active, clusters, crime, events, geo, reports, trends
from cronica.operators import clean as clean_ops
from cronica.session import fresh_path
from cronica.sources.tables import read_table


def _incidents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incidents")


def count_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of incident rows, repeats and NULLs included."""
    return reports.count_rows(_incidents(spark, tables))


def crime_types(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct crime labels exactly as written."""
    return reports.crime_types(_incidents(spark, tables))


def count_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Class balance: rows per crime label as written."""
    return reports.count_by_type(_incidents(spark, tables))


def count_by_type_district(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per crime label and district as written, for a stacked bar chart."""
    return reports.count_by_type_district(_incidents(spark, tables))


def count_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per year, read by position from the date text."""
    return reports.count_by_year(_incidents(spark, tables))


def top_crime_types(spark: SparkSession, tables: str) -> DataFrame:
    """The five most frequent crime labels."""
    return reports.top_crime_types(_incidents(spark, tables), k=5)


def slice_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Rows 1,001 to 2,000 of the incidents in news-id order."""
    return reports.slice_incidents(_incidents(spark, tables), offset=1000, limit=1000)


def sample_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 1% sample of distinct reports for review."""
    return reports.sample_incidents(_incidents(spark, tables))


def describe_table(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the stored incident table with their Spark SQL types and positions."""
    rows = reports.describe_columns(_incidents(spark, tables))
    return spark.createDataFrame(rows, "col_name string, data_type string, ordinal int")


def approx_body_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of body length per crime label."""
    return reports.approx_length_quantiles(_incidents(spark, tables))


def _clean(spark: SparkSession, tables: str, keep: list[str] | None = None) -> DataFrame:
    places = read_table(spark, tables, "places")
    return clean_ops.clean_incidents(_incidents(spark, tables), places, keep=keep)


def clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised, de-duplicated incidents, stored with a quarantine of unreadable rows."""
    places = read_table(spark, tables, "places")
    out = fresh_path(spark, "clean_incidents")
    # One pass over the incidents: the clean table keeps the raw district and date text, and
    # the quarantine is cut from the stored clean table without a second de-duplication.
    rows = clean_ops.clean_incidents(_incidents(spark, tables), places, keep=["distrito", "fecha_publicacion"])
    rows.write.parquet(f"{out}/clean")
    stored = spark.read.parquet(f"{out}/clean")
    clean_ops.quarantined(stored).write.parquet(f"{out}/quarantine")
    return stored.select(*clean_ops.CLEAN_COLUMNS)


def yearly_counts_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct incidents per parsed year and normalised crime label."""
    return clean_ops.yearly_counts_by_type(_clean(spark, tables))


def monthly_counts_by_district(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct incidents per month and normalised district."""
    return clean_ops.monthly_counts_by_district(_clean(spark, tables))


def type_share_by_district(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each crime label within each district."""
    return clean_ops.type_share_by_district(_clean(spark, tables))


def top_types_per_district(spark: SparkSession, tables: str) -> DataFrame:
    """The three most frequent crime labels in each district."""
    return clean_ops.top_types_per_district(_clean(spark, tables), k=3)


def district_year_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct incidents per district (rows) and year 2019-2024 (columns)."""
    return clean_ops.district_year_matrix(_clean(spark, tables))


def late_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents that landed more than 30 days after their publication date."""
    return clean_ops.late_incidents(_clean(spark, tables, keep=["ingested_at"]), days=30)


def lemmatize_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Each title word replaced by its crime-lexicon lemma."""
    lexicon = read_table(spark, tables, "crime_lexicon")
    titled = _incidents(spark, tables).where(F.col("titulo").isNotNull())
    return crime.lemmatize(titled, lexicon).select("news_id", "lemmas")


def filter_crime_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents whose title holds a crime word exactly as written in the lexicon."""
    lexicon = read_table(spark, tables, "crime_lexicon")
    return crime.filter_crime_titles(_incidents(spark, tables), lexicon).select("news_id", "titulo")


def filter_crime_titles_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Crime-title filter that ignores case, accents and punctuation."""
    lexicon = read_table(spark, tables, "crime_lexicon")
    kept = crime.filter_crime_titles(_incidents(spark, tables), lexicon, normalize=True)
    return kept.select("news_id", "titulo")


def crime_word_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences and rows per crime lemma among incident title words."""
    lexicon = read_table(spark, tables, "crime_lexicon")
    return crime.crime_word_frequency(_incidents(spark, tables), lexicon)


def geocode_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The geocoding request list: each distinct full address once, percent-encoded."""
    return geo.geocode_requests(_addressed(spark, tables), "address={address}")


def crime_titles_with_fallback_lemmas(spark: SparkSession, tables: str) -> DataFrame:
    """Crime-titled incidents, with words outside the crime lexicon read through a whole-language lemma table."""
    lexicon, dictionary = (read_table(spark, tables, t) for t in ("crime_lexicon", "lemma_dictionary"))
    return crime.filter_with_fallback(_incidents(spark, tables), lexicon, dictionary).select("news_id", "titulo")


def tag_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Every place name contained in each incident body, as a substring."""
    places = read_table(spark, tables, "places")
    return crime.tag_districts(_incidents(spark, tables), places).select("news_id", "ubicacion")


def tag_districts_token(spark: SparkSession, tables: str) -> DataFrame:
    """Place names mentioned as whole words in each body, longest match first."""
    places = read_table(spark, tables, "places")
    return crime.tag_districts_token(_incidents(spark, tables), places).select("news_id", "ubicacion")


def crime_articles_per_district(spark: SparkSession, tables: str) -> DataFrame:
    """Crime-titled reports per district named in their body."""
    lexicon = read_table(spark, tables, "crime_lexicon")
    places = read_table(spark, tables, "places")
    kept = crime.filter_crime_titles(_incidents(spark, tables), lexicon)
    return crime.crime_articles_per_district(crime.tag_districts(kept, places))


def _addressed(spark: SparkSession, tables: str) -> DataFrame:
    return geo.full_addresses(_incidents(spark, tables))


def store_answers(spark: SparkSession, tables: str, addressed: DataFrame) -> DataFrame:
    """Parses the stored geocoder answers for the requested addresses and stores them by address.

    Each distinct address is requested once; answers for addresses nobody asked about are
    not kept.  Returns a scan of the stored answers.
    """
    requests = geo.geocode_requests(addressed)
    parsed = geo.latest_answers(geo.parse_geocodes(read_table(spark, tables, "geocode_responses")))
    answers = requests.join(parsed, "address", "left").select("address", "request", "lat", "lng")
    out = fresh_path(spark, "geocode_answers")
    answers.write.parquet(out)
    return spark.read.parquet(out)


def geocode_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates for every addressed incident from the stored geocoder answers."""
    addressed = _addressed(spark, tables)
    answers = store_answers(spark, tables, addressed)
    located = geo.geocode(addressed, answers)
    return located.select("news_id", "direccion_completa", "lat", "lng")


def geocode_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per district as written: addresses, resolved addresses, rows and resolved share."""
    addressed = _addressed(spark, tables)
    answers = store_answers(spark, tables, addressed)
    return geo.geocode_coverage(addressed, answers)


def recover_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses without coordinates, each with those of a resolved address that differs only in spelling."""
    out = fresh_path(spark, "all_answers")
    geo.latest_answers(geo.parse_geocodes(read_table(spark, tables, "geocode_responses"))).write.parquet(out)
    return geo.recover_coordinates(_addressed(spark, tables), spark.read.parquet(out))


def incident_map_points(spark: SparkSession, tables: str) -> DataFrame:
    """Located incidents as map points."""
    return geo.incident_points(geocode_incidents(spark, tables))


def incident_density_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Located incidents per map cell of 0.01 degrees and crime type, for a map readable at any size."""
    addressed = _addressed(spark, tables)
    answers = store_answers(spark, tables, addressed)
    typed = addressed.select("news_id", "direccion_completa", normalize_label(F.col("tipo_delito")).alias("tipo_delito_norm"))
    return geo.density_grid(geo.geocode(typed.distinct(), answers))


def address_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 addresses with the most distinct incidents."""
    return geo.address_hotspots(_incidents(spark, tables), k=20)


def approx_distinct_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct full addresses per district, to size geocoding."""
    return geo.approx_distinct_addresses(_incidents(spark, tables))


def active_addresses_30d(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of different addresses with incidents in the 30 days up to each day, from kept daily summaries."""
    dated = _addressed(spark, tables).withColumn("fecha", parse_publication_date(F.col("fecha_publicacion")))
    summaries = fresh_path(spark, "address_summaries")
    active.summarize(spark, summaries, dated)
    return active.active_addresses(spark, summaries, days=30)


def incident_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Places where located incidents crowd together: at least 5 within 200 m, joined to their neighbours."""
    return clusters.clusters(incident_map_points(spark, tables), radius=200, least=5)


def crime_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Months in which a district saw far more crimes of one type than in the year before."""
    return trends.crime_alerts(_clean(spark, tables))


def district_crime_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How much crime each district has, how it changed in 2024, its main type and its centre."""
    answers = store_answers(spark, tables, _addressed(spark, tables))
    rows = _clean(spark, tables, keep=["direccion", "distrito"])
    address = geo.full_address(F.col("direccion"), F.col("distrito"))
    located = geo.geocode(rows.withColumn("direccion_completa", address), answers)
    return trends.district_profile(located, read_table(spark, tables, "places"), 2024)


def group_incident_events(spark: SparkSession, tables: str) -> DataFrame:
    """Reports grouped by the event they tell of, so that a crime counts once however many news cover it."""
    return events.group_events(_clean(spark, tables, keep=["titulo", "fuente"]))
