"""Ingestion jobs that load deliveries into a store and summarize the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.functions.utc import utc_year
from reelrank.operators.counters import aggregate_rating_totals
from reelrank.operators.stacking import union_with_label
from reelrank.plans.ingest import (
    FILE_LOG_SCHEMA,
    append_movies_and_ratings,
    load_clean_files,
    load_delivery,
)
from reelrank.queries.inputs import load_catalog_and_stage_ratings, restore_archives
from reelrank.runtime import ScratchScope, releasing_scratch
from reelrank.sources.store import Store
from reelrank.sources.tables import read_tables
from reelrank.streaming.ingest import ingest_ratings


def ingest_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV delivery into an empty store and summarize its tables."""
    store = Store.temporary(spark)
    _load(store, data_dir, "csv")
    return union_with_label("table_name", _summarize_store_tables(store))


def ingest_dataset_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `::`-delimited delivery into an empty store and summarize its tables."""
    store = Store.temporary(spark)
    _load(store, data_dir, "dat")
    return union_with_label("table_name", _summarize_store_tables(store))


def ingest_into_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV delivery to a store with existing movies and ratings, then summarize it."""
    store = Store.temporary(spark)
    with ScratchScope(), store.update() as update:
        append_movies_and_ratings(
            update, *read_tables(spark, data_dir, "movies", "ratings")
        )
    _load(store, data_dir, "csv")
    return union_with_label("table_name", _summarize_store_tables(store))


def ingest_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files of both formats, all-or-nothing per file, and return the file log."""
    store = Store.temporary(spark)
    with ScratchScope():
        source_dirs = restore_archives(
            spark, data_dir, "rating_csv_lines", "rating_dat_lines"
        )
        load_clean_files(store, *source_dirs)
    return store.read("file_log", FILE_LOG_SCHEMA).drop("folder")


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the CSV catalog, stream in the CSV rating files and summarize the store."""
    store = Store.temporary(spark)
    with ScratchScope():
        ingest_ratings(
            store, load_catalog_and_stage_ratings(store, data_dir)
        ).awaitTermination()
    tables = _summarize_store_tables(store)
    del tables["genres"]
    return union_with_label(
        "table_name", tables | {"movies": tables["movies"].drop("name").distinct()}
    )


@releasing_scratch
def _load(store: Store, data_dir: str, file_format: str) -> None:
    archive_names = f"movie_{file_format}_lines", f"rating_{file_format}_lines"
    load_delivery(
        store,
        *restore_archives(store.spark, data_dir, *archive_names),
        load_id=file_format,
    )


def _summarize_store_tables(store: Store) -> dict[str, DataFrame]:
    """Project the four tables onto `(id, name, n, total)`, aggregating ratings by UTC year."""
    counter_exprs = "ratings AS n", "total_rating AS total"
    year = utc_year("ts").cast("bigint").alias("id")
    movies = store.read("movies", schemas.MOVIES_WITH_COUNTERS)
    users = store.read("users", schemas.USERS)
    genres = store.read("genres", schemas.GENRES)
    yearly_totals = aggregate_rating_totals(
        store.read("ratings", schemas.RATINGS), year
    )
    return {
        "movies": movies.selectExpr("movieid AS id", "title AS name", *counter_exprs),
        "users": users.selectExpr("userid AS id", "ratings AS n"),
        "genres": genres.selectExpr("_id AS id", "name", "count AS n"),
        "ratings": yearly_totals.selectExpr("id", *counter_exprs),
    }
