"""Check that each query with a SQL equivalent exactly matches DuckDB on the same input tables."""

from functools import partial

import pytest

from reelrank.queries import (
    graph,
    graph_sql,
    loading,
    loading_sql,
    publishing,
    publishing_sql,
    reading,
    reading_sql,
    recommending,
    recommending_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
)
from reelrank.runtime import map_concurrently
from tests.compare import assert_same_table, run_sql

SQL_BY_QUERY = {
    reading.read_movies_csv: reading_sql.CSV_MOVIES,
    reading.read_movies_dat: reading_sql.DAT_MOVIES,
    reading.read_ratings_csv: reading_sql.CSV_RATINGS,
    reading.read_ratings_dat: reading_sql.DAT_RATINGS,
    reading.cast_fields: reading_sql.TYPED_FIELDS,
    reading.epoch_to_timestamp: reading_sql.LINE_TIMESTAMPS,
    reading.split_genres: reading_sql.GENRE_ELEMENTS,
    reading.quarantine_malformed_lines: reading_sql.MALFORMED_LINES,
    reading.scan_table: reading_sql.TYPED_DOCUMENTS,
    reading.infer_document_schema: reading_sql.DOCUMENT_SCHEMAS,
    loading.ingest_dataset_csv: loading_sql.CSV_STORE,
    loading.ingest_dataset_dat: loading_sql.DAT_STORE,
    loading.ingest_into_existing_store: loading_sql.EXTENDED_STORE,
    loading.ingest_strict_files: loading_sql.FILE_STATUSES,
    loading.ingest_incremental: loading_sql.STREAMED_STORE,
    upkeep.unwind_genres: upkeep_sql.LISTED_GENRES,
    upkeep.genre_counts: upkeep_sql.GENRE_COUNTS,
    upkeep.genre_dimension: upkeep_sql.NUMBERED_GENRES,
    upkeep.user_rating_counts: upkeep_sql.USER_COUNTS,
    upkeep.movie_rating_totals: upkeep_sql.MOVIE_TOTALS,
    upkeep.upsert_user_counts: upkeep_sql.UPSERTED_USER_COUNTS,
    upkeep.merge_movie_totals: upkeep_sql.MERGED_MOVIE_TOTALS,
    upkeep.upsert_catalog: upkeep_sql.MERGED_CATALOG,
    upkeep.merge_latest_ratings: upkeep_sql.MERGED_LATEST_RATINGS,
    upkeep.repair_repeated_loads: upkeep_sql.REPAIRED_COUNTERS,
    upkeep.compact_store: upkeep_sql.COMPACTED_STORE,
    reports.audit_ratings: reports_sql.RATING_AUDIT,
    reports.audit_catalog: reports_sql.CATALOG_AUDIT,
    reports.repeat_rating_impact: reports_sql.DUPLICATE_RATING_IMPACT,
    reports.rating_matrix_profile: reports_sql.MATRIX_PROFILE,
    reports.movie_rating_summary: reports_sql.MOVIE_SUMMARIES,
    reports.genre_rating_stats: reports_sql.GENRE_PERIOD_SUMMARIES,
    reports.release_year_ratings: reports_sql.RELEASE_YEAR_SUMMARIES,
    reports.top_movies_per_genre: reports_sql.TOP_MOVIES_BY_GENRE,
    reports.user_genre_profile: reports_sql.USER_GENRE_PROFILES,
    reports.movie_counter_history: reports_sql.COUNTER_HISTORY,
    reports.movie_popularity_tail: reports_sql.HEAD_AND_TAIL,
    graph.corated_movie_neighbours: graph_sql.CORATED_NEIGHBOURS,
    training.train_test_split: training_sql.TRAIN_TEST_SPLIT,
    training.drop_cold_start: training_sql.SCORABLE_HELD_OUT,
    training.bias_baseline: training_sql.BIASES,
    recommending.recommend_top_k: recommending_sql.TOP_MOVIES,
    recommending.score_with_saved_model: recommending_sql.SCORED_RATINGS,
    recommending.recommend_with_fallback: recommending_sql.LISTS_WITH_FALLBACK,
    recommending.recommend_genre_shelves: recommending_sql.RECOMMENDATIONS_BY_GENRE,
    recommending.top_audience_per_movie: recommending_sql.TOP_AUDIENCES,
    recommending.similar_movies: recommending_sql.SIMILAR_MOVIES,
    publishing.explode_recommendations: publishing_sql.LIST_ELEMENTS,
    publishing.flatten_recommendations: publishing_sql.FLAT_RECOMMENDATIONS,
    publishing.join_titles: publishing_sql.RECOMMENDATIONS_WITH_TITLES,
    publishing.write_recommendations: publishing_sql.FLAT_RECOMMENDATIONS,
    publishing.write_recommendations_titled: publishing_sql.RECOMMENDATIONS_WITH_TITLES,
    publishing.current_recommendations: publishing_sql.SERVED_LISTS,
    publishing.explain_recommendations: publishing_sql.EXPLAINED_RECOMMENDATIONS,
    publishing.audit_recommendations: publishing_sql.LIST_AUDIT,
    publishing.recommendation_coverage: publishing_sql.COVERAGE,
    publishing.recommendation_genre_mix: publishing_sql.GENRE_MIX,
    publishing.recommendation_churn: publishing_sql.CHURN,
    publishing.recommendation_uptake: publishing_sql.UPTAKE,
    publishing.recommendation_diversity: publishing_sql.DIVERSITY,
    streams.stream_catalog_genres: streams_sql.CATALOG_GENRES,
    streams.stream_current_movie_totals: streams_sql.CURRENT_TOTALS,
    streams.stream_trending_movies: streams_sql.WEEKLY_TOP_MOVIES,
    streams.stream_model_error: streams_sql.DAILY_ERROR,
}

# Together, these queries cover every code path that only runs for inputs above a size threshold.
QUERIES_WITH_LARGE_SCALE_PATH = [
    loading.ingest_strict_files,
    reports.audit_ratings,
    reports.movie_rating_summary,
    reports.user_genre_profile,
    reports.movie_popularity_tail,
    graph.corated_movie_neighbours,
    training.drop_cold_start,
    training.bias_baseline,
    recommending.score_with_saved_model,
    recommending.recommend_with_fallback,
    recommending.recommend_genre_shelves,
    recommending.top_audience_per_movie,
    recommending.similar_movies,
    publishing.join_titles,
    publishing.explain_recommendations,
    publishing.audit_recommendations,
    publishing.recommendation_uptake,
    streams.stream_model_error,
]


def name_of(query):
    return query.__name__


def check(spark, query, data_dir):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, query, odd_dir, small_dir, empty_dir):
    map_concurrently(
        spark, partial(check, spark, query), [odd_dir, small_dir, empty_dir]
    )


@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_SCALE_PATH, ids=name_of)
def test_large_scale_path_matches_sql(spark, query, odd_dir, as_if_huge):
    check(spark, query, odd_dir)
