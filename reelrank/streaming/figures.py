"""Streaming rating totals, weekly top movies and model error metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    pmod,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.utc import utc_date, utc_week
from reelrank.kernels.revisions import drop_superseded, revise
from reelrank.operators.catalog import get_movie_titles
from reelrank.operators.counters import merge_totals
from reelrank.operators.factors import FactorModel
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.operators.revisions import RATING_KEY_COLUMNS
from reelrank.operators.splits import filter_finite_ratings
from reelrank.runtime import checkpoint
from reelrank.sources.store import Store, Update
from reelrank.streaming.batches import (
    FileStreamSource,
    start_job,
    create_rocksdb_session,
)

WEEKLY_TOP_MOVIES_SCHEMA = (
    "week date, place int, movieid bigint, title string, raters bigint, ratings bigint"
)
DAILY_ERROR_SCHEMA = (
    "day date, ratings bigint, cold_user bigint, cold_movie bigint, scored bigint,"
    " error_sum double, squared_error_sum double, mean_error double, rmse double"
)

_RATING_HISTOGRAM_SCHEMA = "movieid bigint, rating double, raters bigint"
_WEEKLY_COUNTS_SCHEMA = "week date, movieid bigint, raters bigint, ratings bigint"


def track_current_totals(
    store: Store, arrivals: FileStreamSource, state_partitions: int, buckets: int
) -> StreamingQuery:
    """Maintain `star_counts`, a per-movie histogram of each user's latest rating.

    Spark's state store holds the latest rating for each (user, movie) pair, hashed into `buckets`
    that should grow to a few thousand pairs each. A micro-batch reads only the affected buckets,
    and each superseding rating moves one rater between two counts. The counts are integers, so
    retracting a rating adds no floating-point error. Neither `state_partitions` nor `buckets`
    may change after the first run.
    """
    ratings = arrivals.ratings(create_rocksdb_session(store.spark, state_partitions))
    event_micros = coalesce(unix_micros("ts"), lit(-(2**63))).alias("micros")
    revisions = (
        filter_finite_ratings(ratings)
        .dropna(subset=RATING_KEY_COLUMNS)
        .select(*RATING_KEY_COLUMNS, event_micros, "rating")
    )
    count_deltas = (
        revisions.mapInPandas(drop_superseded, revisions.schema)
        .withColumn("bucket", pmod(xxhash64(*RATING_KEY_COLUMNS), lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            revise, _RATING_HISTOGRAM_SCHEMA, "revisions binary", "update", "NoTimeout"
        )
    )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("movieid", "rating").agg(
            F.sum("raters").alias("raters")
        )

    def write_batch(update: Update, deltas: DataFrame) -> None:
        update.amend(
            "star_counts", deltas.filter("raters != 0"), "add", "movieid", "rating"
        )

    return start_job(
        "current_totals",
        store,
        count_deltas,
        arrivals.interval,
        prepare_batch,
        write_batch,
    )


def current_totals(store: Store) -> DataFrame:
    """Return each movie's rater count and the sum and mean of latest ratings from `star_counts`."""
    return (
        store.read("star_counts", _RATING_HISTOGRAM_SCHEMA)
        .filter("raters > 0")
        .groupBy("movieid")
        .agg(
            F.sum("raters").alias("raters"),
            expr("sum(rating * raters) AS total_rating"),
        )
        .withColumn("mean_rating", col("total_rating") / col("raters"))
    )


def track_weekly_charts(
    store: Store,
    arrivals: FileStreamSource,
    movies: DataFrame,
    state_partitions: int,
    k: int = 10,
) -> StreamingQuery:
    """Maintain `weekly_charts`, the top `k` movies by distinct raters in each UTC week.

    Spark's state store tracks the raters already counted, so late data updates its week regardless
    of age. A micro-batch re-ranks only the affected weeks. `state_partitions` cannot change after
    the first run.
    """
    ratings = arrivals.ratings(create_rocksdb_session(store.spark, state_partitions))
    rater_keys = ["week", "movieid", "userid"]
    weekly_ratings = (
        ratings.filter("ts IS NOT NULL")
        .withColumn("week", utc_week("ts"))
        .select(rater_keys)
    )
    # Each batch emits a running count per affected rater, who is new if it equals the batch count.
    # Unlike `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
    running_counts = weekly_ratings.groupBy(rater_keys).agg(
        count("*").alias("ever"), lit(0).alias("now")
    )
    counts = running_counts.union(weekly_ratings.selectExpr("*", "0L", "1"))

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        rater_counts = batch_df.groupBy(rater_keys).agg(
            F.sum("ever").alias("ever"), F.sum("now").alias("now")
        )
        agg_exprs = expr("count_if(ever = now) AS raters"), F.sum("now").alias(
            "ratings"
        )
        return checkpoint(rater_counts.groupBy("week", "movieid").agg(*agg_exprs))

    write_batch = partial(
        _update_weekly_top_movies,
        titles=Lookup(get_movie_titles(movies), "movieid"),
        k=k,
    )
    return start_job(
        "weekly_charts", store, counts, arrivals.interval, prepare_batch, write_batch
    )


def _update_weekly_top_movies(
    update: Update, deltas: DataFrame, titles: Lookup, k: int
) -> None:
    week_start_days = deltas.agg(collect_set(unix_date("week"))).first()[0]
    week_filter = f"week IN (NULL{''.join(f', date_from_unix_date({day})' for day in week_start_days)})"
    stored_counts = update.read("weekly_tallies", _WEEKLY_COUNTS_SCHEMA).filter(
        week_filter
    )
    update.amend(
        "weekly_tallies", deltas.sortWithinPartitions("week"), "add", "week", "movieid"
    )
    merged_counts = merge_totals(stored_counts, deltas, "week", "movieid")
    top_movies = get_top_k_per_group(
        merged_counts, ["week"], [desc("raters"), "movieid"], k
    )
    columns = "week", "place", "movieid", "title", "raters", "ratings"
    update.amend(
        "weekly_charts",
        titles.join(top_movies, "left").select(*columns),
        "replace",
        "week",
    )


def track_model_error(
    store: Store, arrivals: FileStreamSource, model: FactorModel
) -> StreamingQuery:
    """Maintain `daily_error`, the prediction error metrics and cold-start counts per UTC day."""
    valid_ratings = filter_finite_ratings(arrivals.ratings(store.spark)).filter(
        "ts IS NOT NULL"
    )
    prepare_batch = partial(_compute_daily_errors, model=model.prepared())
    return start_job(
        "daily_error",
        store,
        valid_ratings,
        arrivals.interval,
        prepare_batch,
        _merge_daily_errors,
    )


def _compute_daily_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    return (
        model.score(ratings, keep_cold=True)
        .withColumn("error", col("prediction") - col("rating"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            expr("count(*) AS ratings"),
            expr("count_if(user_vector IS NULL) AS cold_user"),
            expr(
                "count_if(user_vector IS NOT NULL AND movie_vector IS NULL) AS cold_movie"
            ),
            expr("count(error) AS scored"),
            expr("sum(error) AS error_sum"),
            expr("sum(error * error) AS squared_error_sum"),
        )
    )


def _merge_daily_errors(update: Update, added: DataFrame) -> None:
    stored_totals = update.read("daily_error", DAILY_ERROR_SCHEMA).select(added.columns)
    metrics = merge_totals(stored_totals, added, "day").selectExpr(
        "*",
        "try_divide(error_sum, scored) AS mean_error",
        "sqrt(try_divide(squared_error_sum, scored)) AS rmse",
    )
    update.replace("daily_error", metrics)
