"""Run each streaming job over its full input in micro-batches and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.plans.publish import SERVING_SCHEMA
from reelrank.queries.inputs import (
    stage_stream_files,
    load_catalog_and_stage_ratings,
    load_saved_model,
)
from reelrank.runtime import (
    ScratchScope,
    get_partition_count,
    releasing_scratch,
    get_task_count,
)
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table, read_tables
from reelrank.streaming import figures
from reelrank.streaming.ingest import ingest_movies, ingest_ratings
from reelrank.streaming.recommend import (
    REFRESHED_LISTS_SCHEMA,
    refresh_lists,
    retrain_on_schedule,
)
from reelrank.streaming.replay import replay_history

RETRAIN_EVERY_SECONDS = 60
RATINGS_PER_STATE_PARTITION = 5_000_000
RATINGS_PER_BUCKET = 2000


def stream_catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all `::`-delimited movie files and return the genres table."""
    store = Store.temporary(spark)
    with ScratchScope():
        ingest_movies(
            store, stage_stream_files(spark, data_dir, "movie_dat_lines")
        ).awaitTermination()
    return store.read("genres", f"{schemas.GENRES}, movies bigint")


def stream_current_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counters based on the latest rating per user and movie."""
    store = Store.temporary(spark)
    ratings = read_table(spark, data_dir, "ratings")
    num_buckets = get_partition_count(ratings.count(), RATINGS_PER_BUCKET)
    _replay_with_state(
        ratings, partial(figures.track_current_totals, store, buckets=num_buckets)
    )
    return figures.current_totals(store)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten movies by rater count, updated for late-arriving data."""
    store = Store.temporary(spark)
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    _replay_with_state(
        ratings, partial(figures.track_weekly_charts, store, movies=movies)
    )
    return store.read("weekly_charts", figures.WEEKLY_TOP_MOVIES_SCHEMA)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's daily error on incoming ratings, with cold-start row counts."""
    store = Store.temporary(spark)
    ratings = read_table(spark, data_dir, "ratings")
    model = load_saved_model(spark, data_dir)
    with ScratchScope():
        replay_history(ratings, partial(figures.track_model_error, store, model=model))
    return store.read("daily_error", figures.DAILY_ERROR_SCHEMA).drop(
        "error_sum", "squared_error_sum"
    )


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies as of their last rating, using fixed movie factors."""
    store = Store.temporary(spark)
    ratings, movie_factors = read_tables(spark, data_dir, "ratings", "movie_factors")
    _replay_with_state(
        ratings, partial(refresh_lists, store, movie_factors=movie_factors)
    )
    return store.read("fresh_lists", REFRESHED_LISTS_SCHEMA)


def stream_retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV ratings with scheduled retraining and return the final serving table."""
    store = Store.temporary(spark)
    with ScratchScope():
        ingest_query = ingest_ratings(
            store, load_catalog_and_stage_ratings(store, data_dir)
        )
        try:
            retrain_on_schedule(store, ingest_query, RETRAIN_EVERY_SECONDS)
        finally:
            ingest_query.stop()
    return store.read("serving", SERVING_SCHEMA).drop("run_at")


@releasing_scratch
def _replay_with_state(
    history: DataFrame, start_query: Callable[..., StreamingQuery]
) -> None:
    num_partitions = get_task_count(
        history.sparkSession, history.count(), RATINGS_PER_STATE_PARTITION
    )
    replay_history(history, partial(start_query, state_partitions=num_partitions))
