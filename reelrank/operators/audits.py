"""Data quality checks for the stored ratings and the movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

from reelrank.functions.movies import KNOWN_GENRES, NO_GENRES, release_year
from reelrank.functions.ratings import is_finite, is_on_scale
from reelrank.functions.utc import MICROS_PER_HOUR, micros_between, utc_month
from reelrank.operators.catalog import with_catalog_flag
from reelrank.operators.counters import movie_totals, aggregate_rating_totals
from reelrank.operators.splits import filter_finite_ratings
from reelrank.runtime import get_task_count

RATINGS_PER_TASK = 1_000_000


def count_rating_issues(
    ratings: DataFrame, movies: DataFrame, late_hours: int = 48
) -> DataFrame:
    """Count the rows that fail each check, and those that pass all checks, per UTC load month."""
    checks = {
        "no_rating": isnull("rating") | ~is_finite("rating"),
        "off_scale": is_finite("rating") & ~is_on_scale(),
        "no_ts": isnull("ts"),
        "future_ts": col("ts") > col("loaded_at"),
        "late": micros_between("ts", "loaded_at") > late_hours * MICROS_PER_HOUR,
        "unknown_movie": ~col("listed"),
    }
    return (
        with_catalog_flag(ratings.drop("userid"), movies)
        .withColumns(checks)
        .withColumn("clean", ~greatest(*checks))
        .groupBy(utc_month("loaded_at").alias("month"))
        .agg(
            count("*").alias("ratings"),
            *(count_if(name).alias(name) for name in [*checks, "clean"]),
        )
    )


def find_catalog_issues(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie and `problem`, with the number of affected `ratings`."""
    entry = struct("title", "genres")
    allowed_genres = lit([*KNOWN_GENRES, NO_GENRES])
    has_no_genres = (
        isnull("genres") | (size("genres") == 0) | array_contains("genres", NO_GENRES)
    )
    entry_checks = {
        "repeated_id": count("*") > 1,
        "conflicting_entries": F.min(entry) != F.max(entry),
        "no_title": bool_or(isnull("title") | (col("title") == "")),
        "no_year": bool_or((col("title") != "") & release_year().isNull()),
        "no_genres": bool_or(has_no_genres),
        "unknown_genre": bool_or(size(array_except("genres", allowed_genres)) > 0),
    }
    checks = {name: col(name) for name in entry_checks} | {
        "never_rated": isnull("ratings"),
        "not_in_catalog": isnull("repeated_id"),
    }
    issues = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        movies.groupBy("movieid")
        .agg(*(condition.alias(name) for name, condition in entry_checks.items()))
        .join(movie_totals(ratings), "movieid", "full")
        .select("movieid", explode(issues).alias("problem"), "ratings")
        .fillna(0, ["ratings"])
    )


def measure_duplicate_impact(ratings: DataFrame) -> DataFrame:
    """Measure how duplicates shift the mean of each movie that a user rated more than once.

    Counters and training use every row, so a few accounts can inflate or deflate a movie's rating.
    `fair_mean` weights all raters equally by averaging each user's ratings first.
    """
    # Most pairs occur once, so map-side aggregation would only waste task memory.
    num_tasks = get_task_count(ratings.sparkSession, ratings.count(), RATINGS_PER_TASK)
    by_pair = filter_finite_ratings(ratings).repartition(num_tasks, "movieid", "userid")
    return (
        aggregate_rating_totals(by_pair, "movieid", "userid")
        .groupBy("movieid")
        .agg(
            expr("sum(ratings) AS ratings"),
            expr("count(*) AS raters"),
            expr("count_if(ratings > 1) AS repeaters"),
            expr("max(ratings) AS most_by_one"),
            expr("sum(total_rating) / sum(ratings) AS mean_rating"),
            expr("avg(total_rating / ratings) AS fair_mean"),
        )
        .filter("repeaters > 0")
        .withColumn("inflation", col("mean_rating") - col("fair_mean"))
    )
