"""Counters, derived tables and the merges that keep stored tables up to date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelrank import schemas
from reelrank.functions.movies import format_genres
from reelrank.functions.utc import year_start
from reelrank.operators import catalog
from reelrank.operators.counters import (
    movie_totals,
    aggregate_rating_totals,
    count_ratings_per_user,
    with_counters,
)
from reelrank.operators.stacking import union_with_label, union_users_and_movies
from reelrank.plans.compaction import compact
from reelrank.plans.ingest import (
    add_ratings,
    advance_movies,
    advance_users,
    split_into_yearly_batches,
)
from reelrank.plans.maintenance import (
    remove_copied_ratings,
    upsert_current_ratings,
    upsert_movies,
)
from reelrank.queries.inputs import read_archived_delivery, create_store_from_inputs
from reelrank.sources.store import Store, Update
from reelrank.sources.tables import read_table

# Ratings loaded before this UTC year are already counted; the rest form the new batch.
NEW_BATCH_YEAR = 2024


def unwind_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per entry and listed genre."""
    return catalog.explode_genres(read_table(spark, data_dir, "movies"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre in the catalog."""
    return catalog.genre_counts(read_table(spark, data_dir, "movies"))


def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the `genres` dimension table, with counts and IDs assigned in name order."""
    store = create_store_from_inputs(spark, data_dir, "movies")
    store.write(
        "genres", catalog.build_genre_dimension(store.read("movies")), mode="overwrite"
    )
    return store.read("genres")


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating rows per user, including duplicates."""
    return count_ratings_per_user(read_table(spark, data_dir, "ratings"))


def movie_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and sum for each rated movie."""
    return movie_totals(read_table(spark, data_dir, "ratings"))


def upsert_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's stored rating count before and after upserting the new batch."""
    ratings = read_table(spark, data_dir, "ratings")
    before_df, after_df = _snapshot_before_and_after_batch(
        Store.temporary(spark), "users", advance_users, ratings
    )
    return after_df.join(
        before_df.toDF("userid", "ratings_before"), "userid", "left"
    ).selectExpr(
        "userid",
        "ratings_before",
        "ratings - coalesce(ratings_before, 0) AS added",
        "ratings",
        """CASE WHEN ratings_before IS NULL THEN 'inserted'
                WHEN ratings = ratings_before THEN 'kept' ELSE 'updated' END AS action""",
    )


def merge_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's stored counters before and after merging the new batch."""
    store = create_store_from_inputs(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    before_df, after_df = map(
        with_counters,
        _snapshot_before_and_after_batch(store, "movies", advance_movies, ratings),
    )
    previous_counters = before_df.drop("title", "genres").toDF(
        "movieid", "ratings_before", "total_before"
    )
    return after_df.join(previous_counters.distinct(), "movieid", "left").select(
        "movieid", "title", "ratings_before", "total_before", "ratings", "total_rating"
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV movies into the catalog by ID and return each entry with its merge action."""
    store = Store.temporary(spark)
    store.write("movies", read_table(spark, data_dir, "movies"))
    with read_archived_delivery(spark, data_dir, "movie_csv_lines") as delivery:
        merged_df = upsert_movies(store, delivery)
    return merged_df.select(
        "movieid", "title", format_genres().alias("genres"), "action"
    )


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history, then the CSV ratings, and return the latest rating per user and movie."""
    store = Store.temporary(spark)
    upsert_current_ratings(store, read_table(spark, data_dir, "ratings"))
    with read_archived_delivery(spark, data_dir, "rating_csv_lines") as delivery:
        upsert_current_ratings(store, delivery.rows, delivery.rejects)
    return store.read("current_ratings")


def repair_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and movie counters before and after deduplicating the ratings."""
    store = create_store_from_inputs(spark, data_dir, "ratings")
    original_ratings = store.read("ratings")
    remove_copied_ratings(store)

    def with_original_counts(key: str, deduplicated_totals: DataFrame) -> DataFrame:
        return (
            original_ratings.groupBy(key)
            .agg(count("*").alias("ratings_before"))
            .join(deduplicated_totals, key)
        )

    return union_users_and_movies(
        with_original_counts(
            "userid", aggregate_rating_totals(store.read("ratings"), "userid")
        ),
        with_original_counts("movieid", store.read("movie_totals")),
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch per year, compact the store and return its ratings and counters."""
    store = create_store_from_inputs(spark, data_dir, "movies")
    for batch_id, batch in enumerate(
        split_into_yearly_batches(read_table(spark, data_dir, "ratings"))
    ):
        with store.update("backfill", batch_id) as update:
            add_ratings(update, batch)
    compact(store)
    movies = with_counters(store.read("movies"))
    tables = {
        "ratings": store.read("ratings", schemas.RATINGS),
        "movies": movies.selectExpr(
            "movieid", "title", "ratings AS n", "total_rating AS total"
        ),
        "users": store.read("users", schemas.USERS).selectExpr(
            "userid", "ratings AS n"
        ),
    }
    return union_with_label("table_name", tables)


def _snapshot_before_and_after_batch(
    store: Store,
    table: str,
    apply_batch: Callable[[Update, DataFrame], None],
    ratings: DataFrame,
) -> list[DataFrame]:
    """Snapshot a counter table after loading the earlier ratings and again after the new batch."""
    is_new = col("loaded_at") >= year_start(NEW_BATCH_YEAR)
    snapshots = []
    for batch in (ratings.filter(~is_new), ratings.filter(is_new)):
        with store.update() as update:
            apply_batch(update, batch)
        snapshots.append(store.read(table))
    return snapshots
