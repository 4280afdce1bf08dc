"""Descriptive statistics of the ratings, by movie, genre, user and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    stddev_pop,
)

from reelrank.functions.movies import release_year
from reelrank.functions.utc import utc_month, utc_year
from reelrank.operators.catalog import get_movie_genres, get_movie_titles
from reelrank.operators.counters import movie_totals, aggregate_rating_totals
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import with_running_totals, get_top_k_per_group
from reelrank.operators.splits import filter_finite_ratings
from reelrank.operators.stacking import union_with_label

UNKNOWN_YEAR = -1


def profile_rating_matrix(ratings: DataFrame, min_movies: int = 20) -> DataFrame:
    """Return a one-row profile of the finite ratings: size, density, spread, time span and skew."""
    valid_ratings = filter_finite_ratings(ratings)
    rating_stats = valid_ratings.selectExpr(
        "count(*) AS ratings",
        "avg(rating) AS mean_rating",
        "stddev_pop(rating) AS stddev_rating",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    movies_per_user = valid_ratings.groupBy("userid").agg(
        count_distinct("movieid").alias("movies")
    )
    user_stats = movies_per_user.selectExpr(
        "count(*) AS users",
        "coalesce(sum(movies), 0) AS pairs",
        f"count_if(movies < {min_movies}) AS thin_users",
    )
    movie_stats = movie_totals(valid_ratings).selectExpr(
        "count(*) AS movies", "max(ratings) AS most"
    )
    stats = union_with_label(
        "part", {"ratings": rating_stats, "users": user_stats, "movies": movie_stats}
    )
    return stats.selectExpr(
        *(f"max({name}) AS {name}" for name in stats.columns)
    ).selectExpr(
        "ratings",
        "users",
        "movies",
        "pairs",
        "try_divide(pairs, double(users) * movies) AS density",
        "mean_rating",
        "stddev_rating",
        "first_ts",
        "last_ts",
        "thin_users",
        "try_divide(most, ratings) AS top_movie_share",
    )


def compute_median_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each movie's exact `median_rating` from a histogram, without collecting ratings."""
    histogram = ratings.groupBy("movieid", "rating").count()
    cumulative_counts = with_running_totals(
        histogram, ["movieid", "rating"], through=col("count")
    )
    # The running count spans all movies, so each median is midway between the movie's start and
    # end offsets.
    offset_sums = cumulative_counts.groupBy("movieid").agg(
        expr("min(through - count) + max(through) AS ends")
    )
    return (
        cumulative_counts.join(offset_sums, "movieid")
        .filter("ends BETWEEN 2 * (through - count) AND 2 * through")
        .groupBy("movieid")
        .agg(avg("rating").alias("median_rating"))
    )


def summarize_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating and rater counts, mean, median and standard deviation per catalog movie."""
    valid_ratings = filter_finite_ratings(ratings)
    moments = valid_ratings.groupBy("movieid").agg(
        count("*").alias("ratings"),
        avg("rating").alias("mean_rating"),
        stddev_pop("rating").alias("stddev_rating"),
    )
    rater_counts = valid_ratings.groupBy("movieid").agg(
        count_distinct("userid").alias("raters")
    )
    stats = moments.join(rater_counts, "movieid").join(
        compute_median_ratings(valid_ratings), "movieid"
    )
    return (
        get_movie_titles(movies)
        .join(stats, "movieid", "left")
        .fillna(0, ["ratings", "raters"])
        .select(
            "movieid",
            "title",
            "ratings",
            "raters",
            "mean_rating",
            "median_rating",
            "stddev_rating",
        )
    )


def summarize_genres_by_period(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return counts and mean rating per genre and `period` (a UTC year, `unknown` or `all`).

    Only the distinct user count requires joining individual ratings to genres. All other metrics
    are pre-aggregated by movie.
    """
    genres = Lookup(get_movie_genres(movies), "movieid")
    ratings_with_year = filter_finite_ratings(ratings).withColumn(
        "year", utc_year("ts")
    )
    year_sql = "coalesce(string(year), 'unknown')"
    rating_stats = (
        genres.join(aggregate_rating_totals(ratings_with_year, "movieid", "year"))
        .withColumn("period", expr(f"explode(array('all', {year_sql}))"))
        .groupBy("genre", "period")
        .agg(
            F.sum("ratings").alias("ratings"),
            count_distinct("movieid").alias("movies"),
            (F.sum("total_rating") / F.sum("ratings")).alias("mean_rating"),
        )
    )
    raters = (
        genres.join(ratings_with_year.select("userid", "movieid", "year"))
        .drop("movieid")
        .distinct()
    )
    yearly = raters.groupBy("genre", "year").count().withColumn("year", expr(year_sql))
    overall = raters.groupBy("genre", lit("all")).agg(count_distinct("userid"))
    rater_counts = yearly.union(overall).toDF("genre", "period", "raters")
    return rating_stats.join(rater_counts, ["genre", "period"]).select(
        "genre", "period", "ratings", "raters", "movies", "mean_rating"
    )


def summarize_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie counts and rating statistics per release year, using -1 for unknown years."""
    year = coalesce(F.min(release_year()), lit(UNKNOWN_YEAR)).alias("release_year")
    return (
        movies.groupBy("movieid")
        .agg(year)
        .join(movie_totals(filter_finite_ratings(ratings)), "movieid", "left")
        .groupBy("release_year")
        .agg(
            count("*").alias("movies"),
            count("ratings").alias("rated_movies"),
            coalesce(F.sum("ratings"), lit(0)).alias("ratings"),
            (F.sum("total_rating") / F.sum("ratings")).alias("mean_rating"),
        )
    )


def get_top_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_raters: int = 20
) -> DataFrame:
    """Return each genre's top `k` movies by mean rating, requiring at least `min_raters` raters."""
    eligible_movies = (
        filter_finite_ratings(ratings)
        .groupBy("movieid")
        .agg(
            count("*").alias("ratings"),
            count_distinct("userid").alias("raters"),
            avg("rating").alias("mean_rating"),
        )
        .filter(col("raters") >= min_raters)
    )
    order = [desc("mean_rating"), desc("ratings"), "movieid"]
    return (
        get_top_k_per_group(
            eligible_movies.join(get_movie_genres(movies), "movieid"),
            ["genre"],
            order,
            k,
        )
        .join(get_movie_titles(movies), "movieid")
        .select("genre", "place", "movieid", "title", "ratings", "mean_rating")
    )


def build_user_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, mean, share and rank of each genre per user.

    Every rating also counts under a null genre, which gives the user's total in the same pass.
    """
    genres = (
        get_movie_genres(movies)
        .groupBy("movieid")
        .agg(collect_list("genre").alias("genres"))
    )
    genres_with_total = expr("array_append(coalesce(genres, array()), string(NULL))")
    user_window = Window.partitionBy("userid")
    return (
        Lookup(genres, "movieid")
        .join(
            filter_finite_ratings(ratings).select("userid", "movieid", "rating"), "left"
        )
        .withColumn("genre", explode(genres_with_total))
        .groupBy("userid", "genre")
        .agg(count("*").alias("ratings"), avg("rating").alias("mean_rating"))
        .withColumn("share", col("ratings") / F.max("ratings").over(user_window))
        .filter("genre IS NOT NULL")
        .withColumn(
            "place", row_number().over(user_window.orderBy(desc("ratings"), "genre"))
        )
    )


def compute_counter_history(ratings: DataFrame) -> DataFrame:
    """Return each movie's cumulative counters at the end of every month in which it was rated.

    Each user is counted in the month they first rated the movie, which turns the running
    distinct count into a running sum over at most one row per month.
    """
    ratings_with_month = ratings.filter("ts IS NOT NULL").withColumn(
        "month", utc_month("ts")
    )
    new_raters = (
        ratings_with_month.groupBy("movieid", "userid")
        .agg(F.min("month").alias("month"))
        .groupBy("movieid", "month")
        .agg(count("*").alias("new_raters"))
    )
    cumulative_window = Window.partitionBy("movieid").orderBy("month")
    return (
        aggregate_rating_totals(ratings_with_month, "movieid", "month")
        .join(new_raters, ["movieid", "month"], "left")
        .select(
            "movieid",
            "month",
            col("ratings").alias("added"),
            F.sum("ratings").over(cumulative_window).alias("ratings"),
            F.sum("total_rating").over(cumulative_window).alias("total_rating"),
            F.sum("new_raters").over(cumulative_window).alias("raters"),
        )
    )
