"""Jobs whose result SQL can state, compared with DuckDB on the stored and the odd tables."""

import os

import pytest

from cronica.operators import clean, crime, feed, features, geo, reports, trends
from cronica.plans import feed_jobs, incident_jobs, model_jobs
from cronica.streaming import jobs as streams
from oracle import assert_same_rows

CASES = {
    "count_incidents": (incident_jobs.count_incidents, reports.COUNT_INCIDENTS_SQL),
    "crime_types": (incident_jobs.crime_types, reports.CRIME_TYPES_SQL),
    "count_by_type": (incident_jobs.count_by_type, reports.COUNT_BY_TYPE_SQL),
    "count_by_type_district": (incident_jobs.count_by_type_district, reports.COUNT_BY_TYPE_DISTRICT_SQL),
    "count_by_year": (incident_jobs.count_by_year, reports.COUNT_BY_YEAR_SQL),
    "top_crime_types": (incident_jobs.top_crime_types, reports.TOP_CRIME_TYPES_SQL),
    "slice_incidents": (incident_jobs.slice_incidents, reports.SLICE_INCIDENTS_SQL),
    "sample_incidents": (incident_jobs.sample_incidents, reports.SAMPLE_INCIDENTS_SQL),
    "clean_incidents": (incident_jobs.clean_incidents, clean.CLEAN_INCIDENTS_SQL),
    "yearly_counts_by_type": (incident_jobs.yearly_counts_by_type, clean.YEARLY_COUNTS_BY_TYPE_SQL),
    "monthly_counts_by_district": (incident_jobs.monthly_counts_by_district, clean.MONTHLY_COUNTS_BY_DISTRICT_SQL),
    "type_share_by_district": (incident_jobs.type_share_by_district, clean.TYPE_SHARE_BY_DISTRICT_SQL),
    "top_types_per_district": (incident_jobs.top_types_per_district, clean.TOP_TYPES_PER_DISTRICT_SQL),
    "district_year_matrix": (incident_jobs.district_year_matrix, clean.DISTRICT_YEAR_MATRIX_SQL),
    "late_incidents": (incident_jobs.late_incidents, clean.LATE_INCIDENTS_SQL),
    "filter_crime_titles": (incident_jobs.filter_crime_titles, crime.FILTER_CRIME_TITLES_SQL),
    "tag_districts": (incident_jobs.tag_districts, crime.TAG_DISTRICTS_SQL),
    "tag_districts_token": (incident_jobs.tag_districts_token, crime.TAG_DISTRICTS_TOKEN_SQL),
    "crime_word_frequency": (incident_jobs.crime_word_frequency, crime.CRIME_WORD_FREQUENCY_SQL),
    "crime_articles_per_district": (incident_jobs.crime_articles_per_district,
                                    crime.CRIME_ARTICLES_PER_DISTRICT_SQL),
    "lemmatize_titles": (incident_jobs.lemmatize_titles, crime.LEMMATIZE_TITLES_SQL),
    "geocode_incidents": (incident_jobs.geocode_incidents, geo.GEOCODE_INCIDENTS_SQL),
    "incident_map_points": (incident_jobs.incident_map_points, geo.INCIDENT_MAP_POINTS_SQL),
    "geocode_coverage": (incident_jobs.geocode_coverage, geo.GEOCODE_COVERAGE_SQL),
    "address_hotspots": (incident_jobs.address_hotspots, geo.ADDRESS_HOTSPOTS_SQL),
    "incident_density_grid": (incident_jobs.incident_density_grid, geo.INCIDENT_DENSITY_GRID_SQL),
    "crime_titles_with_fallback_lemmas": (incident_jobs.crime_titles_with_fallback_lemmas,
                                          crime.CRIME_TITLES_WITH_FALLBACK_SQL),
    "crime_alerts": (incident_jobs.crime_alerts, trends.CRIME_ALERTS_SQL),
    "district_crime_profile": (incident_jobs.district_crime_profile, trends.DISTRICT_CRIME_PROFILE_SQL),
    "geocode_requests": (incident_jobs.geocode_requests, geo.GEOCODE_REQUESTS_SQL),
    "count_items_per_feed_page": (feed_jobs.count_items_per_feed_page, feed.COUNT_ITEMS_PER_FEED_PAGE_SQL),
    "split_train_test": (model_jobs.split_train_test, features.SPLIT_TRAIN_TEST_SQL),
    "index_labels": (model_jobs.index_labels, features.INDEX_LABELS_SQL),
    "describe_table": (incident_jobs.describe_table, reports.DESCRIBE_TABLE_SQL),
    "filter_crime_titles_normalized": (incident_jobs.filter_crime_titles_normalized,
                                       crime.FILTER_CRIME_TITLES_NORMALIZED_SQL),
    "ingest_feed_items": (feed_jobs.ingest_feed_items, feed.INGEST_FEED_ITEMS_SQL),
    "resume_feed_ingest": (feed_jobs.resume_feed_ingest, feed.INGEST_FEED_ITEMS_SQL),
    "stream_feed_items": (streams.stream_feed_items, feed.INGEST_FEED_ITEMS_SQL),
    "union_feed_batches": (feed_jobs.union_feed_batches, feed.UNION_FEED_BATCHES_SQL),
    "collect_article_urls": (feed_jobs.collect_article_urls, feed.COLLECT_ARTICLE_URLS_SQL),
    "feed_story_repeats": (feed_jobs.feed_story_repeats, feed.FEED_STORY_REPEATS_SQL),
    "pending_article_urls": (feed_jobs.pending_article_urls, feed.PENDING_ARTICLE_URLS_SQL),
    "follow_feed_chain": (feed_jobs.follow_feed_chain, feed.FOLLOW_FEED_CHAIN_SQL),
    "tokenize_text": (model_jobs.tokenize_text, features.TOKENIZE_TEXT_SQL),
    "remove_stop_words": (model_jobs.remove_stop_words, features.REMOVE_STOP_WORDS_SQL),
    "one_hot_labels": (model_jobs.one_hot_labels, features.ONE_HOT_LABELS_SQL),
    "stream_daily_type_counts": (streams.stream_daily_type_counts, streams.STREAM_DAILY_TYPE_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), sql, tables)


def test_ordered_reports_keep_their_order(spark, sf001):
    from oracle import duckdb_rows
    for job, sql in [(incident_jobs.count_by_type_district, reports.COUNT_BY_TYPE_DISTRICT_SQL),
                     (incident_jobs.count_by_year, reports.COUNT_BY_YEAR_SQL),
                     (incident_jobs.top_crime_types, reports.TOP_CRIME_TYPES_SQL)]:
        _, expected = duckdb_rows(sql, sf001)
        assert [tuple(r) for r in job(spark, sf001).collect()] == expected
