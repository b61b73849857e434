"""Plan shapes: filters and tags stay in the JVM without shuffles; scans prune columns."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cronica.operators import crime, geo, sequence
from cronica.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_tags_need_no_shuffle_or_python(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    lexicon = read_table(spark, sf001, "crime_lexicon")
    places = read_table(spark, sf001, "places")
    df = crime.tag_districts_token(crime.tag_districts(crime.filter_crime_titles(incidents, lexicon), places),
                                   places)
    text = plan(df.select("news_id", "ubicacion"))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_prunes_columns(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    text = plan(incidents.where("tipo_delito IS NOT NULL").select("news_id"))
    assert "descripcion" not in text
    assert "PushedFilters: [IsNotNull(tipo_delito)]" in text


def test_feed_records_scan_pages_once(spark, sf001):
    from cronica.operators.feed import feed_records
    text = plan(feed_records(read_table(spark, sf001, "feed_pages")))
    assert text.count("FileScan parquet") == 1
    assert "Exchange" not in text


def test_counts_combine_map_side(spark, sf001):
    from cronica.operators.reports import count_by_type, top_crime_types
    incidents = read_table(spark, sf001, "incidents")
    text = plan(count_by_type(incidents))
    assert "partial_count" in text and text.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan(top_crime_types(incidents))


def test_clean_incidents_shuffle_once(spark, sf001):
    from cronica.operators.clean import clean_incidents
    text = plan(clean_incidents(read_table(spark, sf001, "incidents"), read_table(spark, sf001, "places")))
    assert text.count("Exchange") == 1
    assert "Python" not in text


def test_title_changes_range_partition_hot_urls(spark, monkeypatch):
    from datetime import datetime

    from cronica.operators.articles import title_changes
    df = spark.createDataFrame([("u", 1, datetime(2024, 1, 1), "a")],
                               "url string, page_id long, fetched_at timestamp, titulo string")
    stored = []
    monkeypatch.setattr(sequence, "checkpointed", lambda chunks: stored.append(plan(chunks)) or chunks)
    title_changes(df)
    assert "rangepartitioning(url" in stored[0]


def test_coverage_counts_addresses_before_the_join(spark):
    rows = spark.createDataFrame([("A", "x")], "distrito string, direccion_completa string")
    answers = spark.createDataFrame([("x", 1.0, 2.0)], "address string, lat double, lng double")
    text = plan(geo.geocode_coverage(rows, answers))
    assert text.index("Join") < text.index("partial_count(1)", text.index("Join"))


def test_previous_rows_match_a_plain_lag_on_a_hot_key(spark):
    rows = spark.range(300_000).selectExpr("if(id % 3 = 0, 'hot', cast(id % 50000 as string)) as k", "id", "id * 2 as v", "uuid() as extra")
    found = sequence.with_previous(rows, "k", ["id"], ["v"], partitions=40).withColumn(
        "expected", F.lag("v").over(Window.partitionBy("k").orderBy("id")))
    assert found.count() == 300_000
    assert found.where("not (prev_v <=> expected) or has_previous <> (expected is not null)").count() == 0
