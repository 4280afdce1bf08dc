"""Per-run monitoring metrics for published recommendation lists.

A single run holds a large fraction of all lists, so its rows are never sorted or collected.
Every metric uses aggregates that Spark can partially compute before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    log2,
    size,
    struct,
    try_divide,
)

from reelrank.functions.ratings import MAX_RATING, MIN_RATING, is_liked
from reelrank.functions.utc import MICROS_PER_DAY, micros_between
from reelrank.operators.catalog import (
    get_catalog_ids,
    get_movie_genres,
    join_genres,
    with_catalog_flag,
)
from reelrank.operators.counters import audiences
from reelrank.operators.factors import DEFAULT_LIST_LENGTH
from reelrank.operators.joins import Lookup
from reelrank.operators.lists import (
    deduplicate_lists,
    explode_lists,
    get_recommended_movie_ids,
    get_distinct_recommendations,
)
from reelrank.operators.ordering import with_running_totals
from reelrank.operators.splits import filter_finite_ratings
from reelrank.runtime import checkpoint


def audit_recommendation_lists(
    lists: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Count short lists, unknown or already rated movies, invalid scores and unserved users."""
    first_rated = ratings.groupBy("userid", "movieid").agg(
        F.min("ts").alias("rated_at")
    )
    first_active = checkpoint(
        ratings.groupBy("userid").agg(F.min("ts").alias("active_since"))
    )
    list_metrics = (
        deduplicate_lists(lists)
        .select("userid", "run_at", size(get_recommended_movie_ids()).alias("picks"))
        .join(first_active, "userid", "left")
        .groupBy("run_at")
        .agg(
            count("*").alias("lists"),
            count_if(col("picks") < k).alias("short_lists"),
            F.sum("picks").alias("picks"),
            expr("count_if(picks > 0 AND active_since < run_at) AS served"),
        )
    )
    is_in_range = col("pick.rating").between(MIN_RATING, MAX_RATING).eqNullSafe(True)
    recommendations = (
        explode_lists(lists)
        .filter("pick.movieid IS NOT NULL")
        .groupBy("userid", "run_at", col("pick.movieid").alias("movieid"))
        .agg(bool_and(is_in_range).alias("on_scale"))
    )
    recommendation_metrics = (
        with_catalog_flag(recommendations, movies)
        .join(first_rated, ["userid", "movieid"], "left")
        .groupBy("run_at")
        .agg(
            expr("count_if(NOT listed) AS unknown_movie"),
            expr("count_if(rated_at < run_at) AS already_rated"),
            expr("count_if(NOT on_scale) AS odd_score"),
        )
    )
    return (
        list_metrics.join(recommendation_metrics, "run_at", "left")
        .join(_count_active_users_before_runs(first_active, lists), "run_at")
        .withColumn("missed_users", col("active") - col("served"))
        .drop("active", "served")
        .fillna(0)
    )


def _count_active_users_before_runs(
    first_active: DataFrame, lists: DataFrame
) -> DataFrame:
    """Count the users `active` before each run, using a running total over a merged timeline."""
    activations = first_active.dropna().selectExpr(
        "active_since AS run_at", "1 AS users"
    )
    events = activations.unionByName(
        _get_distinct_runs(lists).withColumn("users", lit(0))
    )
    timeline = with_running_totals(events, ["run_at", "users"], active=col("users"))
    return timeline.filter("users = 0").drop("users")


def _get_distinct_runs(lists: DataFrame) -> DataFrame:
    return lists.select("run_at").distinct()


def _count_exposures(lists: DataFrame) -> DataFrame:
    return (
        get_distinct_recommendations(lists)
        .groupBy("run_at", "movieid")
        .agg(count("*").alias("exposure"))
    )


def coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute catalog coverage and exposure concentration per run.

    The top-ten share and Gini coefficient are derived from a histogram of exposures. Movies in
    the same bin have consecutive ranks, so their Gini weights have a closed-form sum.
    """
    catalog = get_catalog_ids(movies)
    exposure_window = Window.partitionBy("run_at").orderBy(desc("exposure"))
    run_totals = (
        _count_exposures(lists)
        .join(catalog, "movieid", "semi")
        .groupBy("run_at", "exposure")
        .agg(count("*").alias("movies"))
        .withColumn("above", F.sum("movies").over(exposure_window) - col("movies"))
        .groupBy("run_at")
        .agg(
            expr("sum(exposure * movies) AS picks"),
            expr("sum(movies) AS movies"),
            expr("sum(exposure * least(movies, greatest(10 - above, 0))) AS top_ten"),
            expr("sum(double(exposure * movies) * (2 * above + movies)) AS ranked"),
        )
    )
    return (
        _get_distinct_runs(lists)
        .join(run_totals, "run_at", "left")
        .fillna(0)
        .withColumn("catalog", catalog.agg(count("*").cast("double")).scalar())
        .selectExpr(
            "run_at",
            "picks",
            "movies",
            "try_divide(movies, catalog) AS coverage",
            "try_divide(top_ten, picks) AS top_ten_share",
            "try_divide(catalog * picks - ranked, catalog * picks) AS gini",
        )
    )


def compute_genre_mix(
    lists: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compare each genre's share of a run's recommendations with its share of rated pairs."""
    genres = get_movie_genres(movies)
    exposures = checkpoint(_count_exposures(lists))
    rater_counts = checkpoint(audiences(ratings))
    run_totals = exposures.groupBy("run_at").agg(F.sum("exposure").alias("all_picks"))
    runs = (
        _get_distinct_runs(lists)
        .join(run_totals, "run_at", "left")
        .agg(collect_list(struct("*")))
    )
    genre_exposures = (
        exposures.join(genres, "movieid")
        .groupBy("run_at", "genre")
        .agg(F.sum("exposure").alias("picks"))
    )
    return (
        genres.join(rater_counts, "movieid", "left")
        .groupBy("genre")
        .agg(coalesce(F.sum("raters"), lit(0)).alias("pairs"))
        .withColumns(
            {
                "all_pairs": rater_counts.agg(F.sum("raters")).scalar(),
                "runs": runs.scalar(),
            }
        )
        .selectExpr(
            "genre", "try_divide(pairs, all_pairs) AS rated_share", "inline(runs)"
        )
        .join(genre_exposures, ["run_at", "genre"], "left")
        .fillna(0, ["picks"])
        .withColumn("pick_share", try_divide("picks", "all_picks"))
        .withColumn("lift", try_divide("pick_share", "rated_share"))
        .select("run_at", "genre", "picks", "pick_share", "rated_share", "lift")
    )


def compute_churn(lists: DataFrame) -> DataFrame:
    """Compare each user's recommendations with those from that user's previous run."""
    user_window = Window.partitionBy("userid").orderBy("run_at")
    return (
        lists.select("userid", "run_at", get_recommended_movie_ids().alias("picks"))
        .distinct()
        .withColumn("previous_run_at", lag("run_at").over(user_window))
        .withColumn("previous", lag("picks").over(user_window))
        .filter("previous_run_at IS NOT NULL")
        .withColumn("kept", size(array_intersect("picks", "previous")))
        .selectExpr(
            "userid",
            "run_at",
            "previous_run_at",
            "kept",
            "size(picks) - kept AS added",
            "size(previous) - kept AS dropped",
            "try_divide(kept, size(picks) + size(previous) - kept) AS overlap",
        )
    )


def uptake(lists: DataFrame, ratings: DataFrame, window_days: int = 180) -> DataFrame:
    """Compute recommendation conversion per run and list position.

    Counts all recommendations, previously unrated ones, and those subsequently rated or liked
    within `window_days`.
    """
    recommendations = Lookup(get_distinct_recommendations(lists), "userid", "movieid")
    delay_micros = micros_between("run_at", "ts")
    is_before_cutoff = delay_micros < window_days * MICROS_PER_DAY
    outcomes = (
        recommendations.join(
            filter_finite_ratings(ratings)
            .select("userid", "movieid", "rating", "ts")
            .dropna()
        )
        .filter(is_before_cutoff)
        .groupBy("run_at", "place", "userid")
        .agg(
            bool_or(delay_micros < 0).alias("known"), bool_or(is_liked()).alias("liked")
        )
        .groupBy("run_at", "place")
        .agg(
            expr("count_if(known) AS known"),
            expr("count_if(NOT known) AS rated"),
            expr("count_if(NOT known AND liked) AS liked"),
        )
    )
    return (
        recommendations.table.groupBy("run_at", "place")
        .agg(count("*").alias("picks"))
        .join(outcomes, ["run_at", "place"], "left")
        .fillna(0)
        .withColumn("fresh", col("picks") - col("known"))
        .withColumn("uptake", try_divide("rated", "fresh"))
        .select("run_at", "place", "picks", "fresh", "rated", "liked", "uptake")
    )


def compute_diversity(
    lists: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute mean distinct genres per list and mean novelty for each run, ignoring empty lists.

    A movie's novelty is the self-information, in bits, of a user having rated it (Zhou et al.,
    2010). Unrated movies are excluded from the novelty average.
    """
    recommendations = checkpoint(get_distinct_recommendations(lists).drop("place"))
    genre_counts = (
        join_genres(recommendations, movies)
        .groupBy("run_at")
        .agg(count_distinct("userid", "genre").alias("genres"))
    )
    user_count = ratings.agg(count_distinct("userid")).scalar()
    movie_novelty = audiences(ratings).select(
        "movieid", log2(user_count / col("raters")).alias("bits")
    )
    return (
        Lookup(movie_novelty, "movieid")
        .join(recommendations, "left")
        .groupBy("run_at")
        .agg(count_distinct("userid").alias("lists"), avg("bits").alias("novelty"))
        .join(genre_counts, "run_at", "left")
        .selectExpr(
            "run_at",
            "lists",
            "coalesce(genres, 0) / lists AS genres_per_list",
            "novelty",
        )
    )
