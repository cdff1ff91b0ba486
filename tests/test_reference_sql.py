"""Every report that SQL can state, compared row for row with DuckDB.

Each job runs over the sf0.01 tables and over the ``odd`` tables (nulls,
repeated rows, repeated keys); DuckDB runs the reference SQL kept beside the
job's code over the same Parquet files.
"""

from __future__ import annotations

import pytest

from reportforge.operators import features as feature_ops
from reportforge.operators import graph as graph_ops
from reportforge.operators import ratings as rating_ops
from reportforge.operators import reviews as review_ops
from reportforge.operators import sampling as sampling_ops
from reportforge.operators import text as text_ops
from reportforge.operators import trips as trip_ops
from reportforge.plans import (
    business_reports,
    graph_reports,
    model_jobs,
    stream_jobs,
    text_reports,
    trip_reports,
)
from reportforge.streaming import jobs as stream_ops
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (business_reports.business_rating_stats, review_ops.BUSINESS_RATING_STATS_SQL),
    (business_reports.top_rated_businesses, review_ops.TOP_RATED_BUSINESSES_SQL),
    (business_reports.bottom_rated_businesses, review_ops.BOTTOM_RATED_BUSINESSES_SQL),
    (business_reports.top_rated_business_details, review_ops.TOP_RATED_BUSINESS_DETAILS_SQL),
    (business_reports.palo_alto_address_counts, review_ops.PALO_ALTO_ADDRESS_COUNTS_SQL),
    (business_reports.ny_restaurant_addresses, review_ops.NY_RESTAURANT_ADDRESSES_SQL),
    (business_reports.top_zip_codes, review_ops.TOP_ZIP_CODES_SQL),
    (business_reports.name_average_rating, review_ops.NAME_AVERAGE_RATING_SQL),
    (business_reports.stanford_reviews, review_ops.STANFORD_REVIEWS_SQL),
    (business_reports.top_reviewers, review_ops.TOP_REVIEWERS_SQL),
    (business_reports.texas_review_counts, review_ops.TEXAS_REVIEW_COUNTS_SQL),
    (business_reports.review_star_histogram, review_ops.REVIEW_STAR_HISTOGRAM_SQL),
    (business_reports.category_ratings, review_ops.CATEGORY_RATINGS_SQL),
    (trip_reports.station_hourly_balance, trip_ops.STATION_HOURLY_BALANCE_SQL),
    (trip_reports.bike_relocations, trip_ops.BIKE_RELOCATIONS_SQL),
    (stream_jobs.bike_positions_stream, trip_ops.BIKE_POSITIONS_SQL),
    (trip_reports.trip_table_load, trip_ops.TRIP_TABLE_LOAD_SQL),
    (trip_reports.top_start_stations, trip_ops.TOP_START_STATIONS_SQL),
    (trip_reports.top_end_stations, trip_ops.TOP_END_STATIONS_SQL),
    (trip_reports.top_station_pairs, trip_ops.TOP_STATION_PAIRS_SQL),
    (trip_reports.top_stations_by_mean_duration, trip_ops.TOP_STATIONS_BY_MEAN_DURATION_SQL),
    (trip_reports.san_francisco_station_durations, trip_ops.SAN_FRANCISCO_STATION_DURATIONS_SQL),
    (trip_reports.zip_with_most_stations, trip_ops.ZIP_WITH_MOST_STATIONS_SQL),
    (trip_reports.subscriber_type_counts, trip_ops.SUBSCRIBER_TYPE_COUNTS_SQL),
    (trip_reports.trip_duration_summary, trip_ops.TRIP_DURATION_SUMMARY_SQL),
    (text_reports.polarity_lexicon, text_ops.POLARITY_LEXICON_SQL),
    (text_reports.pos_lexicon, text_ops.POS_LEXICON_SQL),
    (text_reports.corpus_tokens, text_ops.CORPUS_TOKENS_SQL),
    (text_reports.sentiment_totals, text_ops.SENTIMENT_TOTALS_SQL),
    (text_reports.pos_distribution, text_ops.POS_DISTRIBUTION_SQL),
    (text_reports.word_length_profile, text_ops.WORD_LENGTH_PROFILE_SQL),
    (text_reports.key_phrases, text_ops.KEY_PHRASES_SQL),
    (text_reports.untagged_tokens, text_ops.UNTAGGED_TOKENS_SQL),
    (graph_reports.graph_vertices, graph_ops.GRAPH_VERTICES_SQL),
    (graph_reports.out_degrees, graph_ops.OUT_DEGREES_SQL),
    (graph_reports.in_degrees, graph_ops.IN_DEGREES_SQL),
    (graph_reports.out_degree_summary, graph_ops.OUT_DEGREE_SUMMARY_SQL),
    (graph_reports.in_degree_summary, graph_ops.IN_DEGREE_SUMMARY_SQL),
    (graph_reports.connected_components, graph_ops.CONNECTED_COMPONENTS_SQL),
    (graph_reports.triangle_counts_all, graph_ops.TRIANGLE_COUNTS_ALL_SQL),
    (graph_reports.triangle_counts_top, graph_ops.TRIANGLE_COUNTS_TOP_SQL),
    (model_jobs.acceptance_labels, feature_ops.ACCEPTANCE_LABELS_SQL),
    (model_jobs.acceptance_label_summary, feature_ops.ACCEPTANCE_LABEL_SUMMARY_SQL),
    (model_jobs.user_keyword_lists, feature_ops.USER_KEYWORD_LISTS_SQL),
    (model_jobs.item_keyword_lists, feature_ops.ITEM_KEYWORD_LISTS_SQL),
    (model_jobs.interaction_features, feature_ops.INTERACTION_FEATURES_SQL),
    (model_jobs.species_index, feature_ops.SPECIES_INDEX_SQL),
    (model_jobs.rating_split, sampling_ops.RATING_SPLIT_SQL),
    (model_jobs.top_profiles_with_support, rating_ops.TOP_PROFILES_WITH_SUPPORT_SQL),
    (stream_jobs.review_stats_stream, stream_ops.REVIEW_STATS_STREAM_SQL),
    (stream_jobs.sentiment_totals_stream, text_ops.SENTIMENT_TOTALS_SQL),
    (stream_jobs.trip_station_counts_stream, stream_ops.TRIP_STATION_COUNTS_STREAM_SQL),
    (stream_jobs.trip_table_upsert_stream, trip_ops.TRIP_TABLE_LOAD_SQL),
    (stream_jobs.category_acceptance_stream, stream_ops.CATEGORY_ACCEPTANCE_STREAM_SQL),
]

# PageRank runs many rounds; its SQL is checked on the small scale only.
SLOW_CASES = [
    (graph_reports.pagerank_all, graph_ops.PAGERANK_ALL_SQL),
    (graph_reports.pagerank_top, graph_ops.PAGERANK_TOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_reference_sql(spark, job, sql, folder):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), base, sql)
