"""Summary statistics and data quality audits for the ratings and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import audits, sketches, statistics
from reelrank.operators.popularity import classify_head_and_tail
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table, read_tables


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings that fail scale, timestamp or referential integrity checks, per load month."""
    return audits.count_rating_issues(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid catalog entries, unrated movies and rated movie IDs missing from the catalog."""
    return audits.find_catalog_issues(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def repeat_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeat ratings from the same user shift each movie's mean rating."""
    return audits.measure_duplicate_impact(read_table(spark, data_dir, "ratings"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's size, density, time span and skew for review before training."""
    return statistics.profile_rating_matrix(read_table(spark, data_dir, "ratings"))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's rater count and rating mean, median and standard deviation."""
    return statistics.summarize_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count, rater count and mean rating, per year and overall."""
    return statistics.summarize_genres_by_period(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movie counts and ratings by the release year parsed from the end of each title."""
    return statistics.summarize_by_release_year(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre among those with at least twenty raters."""
    return statistics.get_top_movies_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user and genre."""
    return statistics.build_user_genre_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's cumulative counters at the end of every month in which it was rated."""
    return statistics.compute_counter_history(read_table(spark, data_dir, "ratings"))


def movie_popularity_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rater count and classify them as short head or long tail."""
    return classify_head_and_tail(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre by month, year and overall from stored monthly sketches."""
    store = Store.temporary(spark)
    monthly_sketches = sketches.build_monthly_audience_sketches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    store.write("genre_audiences", monthly_sketches)
    return sketches.estimate_distinct_raters(
        store.read("genre_audiences", sketches.AUDIENCE_SKETCH_SCHEMA)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the rating counts per user and per movie."""
    return sketches.compute_activity_quantiles(read_table(spark, data_dir, "ratings"))
