"""Flatten, enrich, deduplicate and merge recommendation lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, lit, posexplode, rank

from reelrank.operators.joins import Lookup


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per element, with its 1-based `place` and the struct `pick`."""
    other_columns = [column for column in lists.columns if column != "recommendations"]
    exploded = lists.select(
        *other_columns, posexplode("recommendations").alias("place", "pick")
    )
    return exploded.withColumn("place", col("place") + 1)


def flatten(lists: DataFrame) -> DataFrame:
    """Flatten nested lists into rows of the recommendations table."""
    return explode_lists(lists).select("pick.movieid", "pick.rating", "userid")


def build_catalog_lookup(movies: DataFrame) -> Lookup:
    return Lookup(movies.select("movieid", "genres", "title"), "movieid")


def join_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join recommendations to the catalog to add `genres` and `title`.

    Movies missing from the catalog are dropped, and duplicate catalog entries duplicate rows.
    """
    return build_catalog_lookup(movies).join(recommendations)


def deduplicate_lists(lists: DataFrame) -> DataFrame:
    """Keep one row per user and run, dropping duplicates left by retried writes."""
    return lists.dropDuplicates(["userid", "run_at"])


def get_recommended_movie_ids() -> Column:
    """Return a list's distinct non-null movie ids, or an empty array for a null list."""
    return expr(
        "array_distinct(array_compact(coalesce(recommendations.movieid, array())))"
    )


def get_distinct_recommendations(lists: DataFrame) -> DataFrame:
    """Return one row per user, run and recommended movie, with its first position as `place`."""
    return (
        deduplicate_lists(lists)
        .withColumn("movieid", explode(get_recommended_movie_ids()))
        .withColumn(
            "place", expr("int(array_position(recommendations.movieid, movieid))")
        )
        .select("userid", "run_at", "movieid", "place")
    )


def to_serving_rows(lists: DataFrame) -> DataFrame:
    """Flatten lists to `(userid, place, movieid, rating, run_at)`, dropping null movie ids."""
    exploded = explode_lists(deduplicate_lists(lists)).filter(
        "pick.movieid IS NOT NULL"
    )
    return exploded.select("userid", "place", "pick.movieid", "pick.rating", "run_at")


def merge_latest_lists(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep each user's full list from their latest run, preferring `existing` on ties."""
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        updates.withColumn("is_new", lit(True))
    )
    recency_rank = rank().over(
        Window.partitionBy("userid").orderBy(desc("run_at"), "is_new")
    )
    return (
        combined.withColumn("age", recency_rank).filter("age = 1").drop("age", "is_new")
    )
