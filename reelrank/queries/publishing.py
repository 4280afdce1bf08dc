"""Jobs that store, serve and monitor published recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.functions.movies import format_genres
from reelrank.operators import lists, monitoring
from reelrank.operators.serving import explain_picks
from reelrank.plans.publish import (
    SERVING_SCHEMA,
    append_runs,
    append_titled_runs,
    serve_runs,
)
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table, read_tables


def explode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the published lists into one row per recommendation, with run timestamp and rank."""
    exploded_df = lists.explode_lists(read_table(spark, data_dir, "past_lists"))
    return exploded_df.select("userid", "run_at", "place", "pick.*")


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the published lists to the schema of the `recommendations` table."""
    return lists.flatten(read_table(spark, data_dir, "past_lists"))


def join_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join genres and titles onto published recommendations, one row per matching catalog entry."""
    published_lists, movies = read_tables(spark, data_dir, "past_lists", "movies")
    return lists.join_titles(lists.flatten(published_lists), movies).withColumn(
        "genres", format_genres()
    )


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each past run to `recommendations` and return the table."""
    store = Store.temporary(spark)
    append_runs(store, read_table(spark, data_dir, "past_lists"))
    return store.read("recommendations", schemas.RECOMMENDATIONS)


def write_recommendations_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each past run to `recommendationstitle` and return the table."""
    store = Store.temporary(spark)
    append_titled_runs(store, *read_tables(spark, data_dir, "past_lists", "movies"))
    titled_df = store.read("recommendationstitle", schemas.RECOMMENDATIONS_WITH_TITLES)
    return titled_df.withColumn("genres", format_genres())


def current_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from all past runs: each user's latest valid list, with titles."""
    store = Store.temporary(spark)
    serve_runs(store, *read_tables(spark, data_dir, "past_lists", "movies"))
    return store.read("serving", SERVING_SCHEMA)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each movie in a user's latest list to the most similar movie they previously liked."""
    return explain_picks(
        *read_tables(spark, data_dir, "past_lists", "ratings", "movie_factors")
    )


def audit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short lists, unknown or already rated movies, bad scores and missed users per run."""
    return monitoring.audit_recommendation_lists(
        *read_tables(spark, data_dir, "past_lists", "movies", "ratings")
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and exposure concentration per run."""
    return monitoring.coverage(*read_tables(spark, data_dir, "past_lists", "movies"))


def recommendation_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of a run's recommendations with its share of ratings."""
    return monitoring.compute_genre_mix(
        *read_tables(spark, data_dir, "past_lists", "movies", "ratings")
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list churn between each user's consecutive runs."""
    return monitoring.compute_churn(read_table(spark, data_dir, "past_lists"))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often users later rated and liked recommended movies, per run and rank."""
    return monitoring.uptake(*read_tables(spark, data_dir, "past_lists", "ratings"))


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of genres per list and the mean recommendation novelty per run."""
    return monitoring.compute_diversity(
        *read_tables(spark, data_dir, "past_lists", "movies", "ratings")
    )
