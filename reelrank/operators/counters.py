"""Additive user and movie rating counters, updated incrementally without rescanning old batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from reelrank.functions.ratings import finite_sum

MOVIE_COUNTER_COLUMNS = ("ratings", "total_rating")


def aggregate_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the row count (`ratings`) and the sum of finite ratings (`total_rating`) per key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("ratings"), finite_sum("rating").alias("total_rating")
    )


def count_ratings_per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userid").agg(count("*").alias("ratings"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    return aggregate_rating_totals(ratings, "movieid")


def merge_totals(existing: DataFrame, increments: DataFrame, *keys: str) -> DataFrame:
    """Sum two tables of totals by key, inserting keys that are missing from `existing`."""
    sums = [F.sum(name).alias(name) for name in existing.columns if name not in keys]
    return existing.unionByName(increments).groupBy(*keys).agg(*sums)


def add_movie_totals(movies: DataFrame, increments: DataFrame) -> DataFrame:
    """Add `increments` to the counters of every matching catalog entry, ignoring unknown movies.

    Counters stay null until an entry gets its first rating.
    """
    keys = [name for name in increments.columns if name not in MOVIE_COUNTER_COLUMNS]
    batch = increments.select(*keys, struct(*MOVIE_COUNTER_COLUMNS).alias("added"))
    updated_counters = {
        name: expr(f"coalesce({name} + added.{name}, {name}, added.{name})")
        for name in MOVIE_COUNTER_COLUMNS
    }
    return (
        with_counters(movies)
        .join(batch, keys, "left")
        .withColumns(updated_counters)
        .drop("added")
    )


def with_counters(movies: DataFrame) -> DataFrame:
    """Add null counter columns to the catalog if it has none."""
    if "ratings" in movies.columns:
        return movies
    return movies.selectExpr(
        "*", "bigint(NULL) AS ratings", "double(NULL) AS total_rating"
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.select("userid", "movieid").distinct()


def audiences(ratings: DataFrame) -> DataFrame:
    """Count the distinct users (`raters`) of each rated movie."""
    return count_raters_from_pairs(get_rated_pairs(ratings))


def count_raters_from_pairs(pairs: DataFrame) -> DataFrame:
    """Count `raters` per movie from already deduplicated `(userid, movieid)` pairs."""
    return pairs.groupBy("movieid").agg(count("*").alias("raters"))
