"""Recommendations that follow the ratings as they arrive."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, current_timestamp, explode, size
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.operators.als import AlsSettings
from reelrank.operators.catalog import with_title
from reelrank.operators.factors import (
    DEFAULT_LIST_LENGTH,
    SIMILARITY_DECIMALS,
    filter_valid_vectors,
)
from reelrank.operators.joins import Lookup
from reelrank.operators.least_squares import (
    build_normal_equations,
    solve_normal_equations,
    to_unaggregated_pairs,
)
from reelrank.operators.matching import find_top_k_matches
from reelrank.operators.splits import filter_finite_ratings
from reelrank.plans.recommend import Recommender
from reelrank.runtime import checkpoint, releasing_scratch
from reelrank.sources.store import Store, Update
from reelrank.streaming.batches import (
    FileStreamSource,
    start_job,
    create_rocksdb_session,
)

REFRESHED_LISTS_SCHEMA = "userid bigint, place int, movieid bigint, rating double"


def refresh_lists(
    store: Store,
    arrivals: FileStreamSource,
    movie_factors: DataFrame,
    state_partitions: int,
    k: int = DEFAULT_LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
) -> StreamingQuery:
    """Maintain `fresh_lists`, recomputing a user's factors and top unrated movies when they rate.

    Movie factors are fixed, so a user's normal equations are running sums. Spark's state store
    holds them with the set of rated movies, which is bounded by the catalog size. Only the users in
    a micro-batch are recomputed and rewritten. `state_partitions` cannot change after the first run.
    """
    if settings.confidence is not None:
        raise ValueError("lists are refreshed from stars, not from implicit feedback")
    movie_lookup = Lookup(filter_valid_vectors(movie_factors, settings.rank), "movieid")
    ratings = arrivals.ratings(create_rocksdb_session(store.spark, state_partitions))
    pairs = movie_lookup.join(to_unaggregated_pairs(filter_finite_ratings(ratings)))
    equations = build_normal_equations(
        pairs, "userid", settings.ridge, collect_set("movieid").alias("rated")
    )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return checkpoint(
            batch_df.select("userid", solve_normal_equations(settings.ridge), "rated")
        )

    def write_batch(update: Update, user_factors: DataFrame) -> None:
        rated_pairs = user_factors.select("userid", explode("rated").alias("movieid"))
        top_matches = find_top_k_matches(
            user_factors,
            movie_lookup.table,
            k,
            exclude=rated_pairs,
            decimals=SIMILARITY_DECIMALS,
        )
        users_without_candidates = user_factors.filter(
            size("rated") == movie_lookup.rows
        ).select("userid")
        recommendations = top_matches.withColumnRenamed("score", "rating").unionByName(
            users_without_candidates, True
        )
        update.amend("fresh_lists", recommendations, "replace", "userid")

    return start_job(
        "fresh_lists", store, equations, arrivals.interval, prepare_batch, write_batch
    )


@releasing_scratch
def retrain(store: Store, recommender: Recommender = Recommender()) -> None:
    """Retrain on the current store snapshot and atomically replace the `serving` table."""
    with store.update() as update:
        recommendations = recommender.picks(update.read("ratings", schemas.RATINGS))
        timestamped_df = recommendations.withColumn("run_at", current_timestamp())
        update.replace(
            "serving", with_title(timestamped_df, update.read("movies", schemas.MOVIES))
        )


def retrain_on_schedule(
    store: Store,
    ingest_query: StreamingQuery,
    interval_seconds: float,
    recommender: Recommender = Recommender(),
) -> int:
    """Retrain periodically while `ingest_query` runs and again when it ends. Return the run count.

    A run is due `interval_seconds` after the previous one started and is deferred until there are
    new ratings. Retraining never blocks ingestion or readers of `serving`.
    """
    run_count = 0
    trained_folders = []
    next_run_at = time.monotonic()
    while True:
        terminated = ingest_query.awaitTermination(1)
        current_folders = store.version().folders.get("ratings", [])
        if current_folders != trained_folders and (
            terminated or time.monotonic() >= next_run_at
        ):
            run_count = run_count + 1
            trained_folders = current_folders
            next_run_at = time.monotonic() + interval_seconds
            retrain(store, recommender)
        if terminated:
            return run_count
