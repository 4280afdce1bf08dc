"""Helpers that convert the tables in a data directory into the inputs each job expects."""

from pyspark.sql import SparkSession

from reelrank.filesystem import HadoopPath
from reelrank.operators.factors import FactorModel
from reelrank.plans.ingest import load_catalog
from reelrank.runtime import (
    run_concurrently,
    map_concurrently,
    allocate_scratch_folder,
    get_partition_count,
)
from reelrank.sources.archive import restore_files
from reelrank.sources.database import DocumentDatabase
from reelrank.sources.delimited import Delivery
from reelrank.sources.layouts import MOVIES_CSV, MOVIES_DAT, RATINGS_CSV, RATINGS_DAT
from reelrank.sources.store import Store
from reelrank.sources.tables import (
    INPUT_SCHEMAS,
    read_table,
    read_tables,
    get_table_path,
)
from reelrank.streaming.batches import FileStreamSource

ARCHIVE_LAYOUTS = {
    "movie_csv_lines": MOVIES_CSV,
    "movie_dat_lines": MOVIES_DAT,
    "rating_csv_lines": RATINGS_CSV,
    "rating_dat_lines": RATINGS_DAT,
}


def restore_archives(
    spark: SparkSession, data_dir: str, *archive_names: str
) -> list[str]:
    """Restore each archive table of raw lines to files and return the output directories."""
    scratch_dir = allocate_scratch_folder(spark, "delivery").location

    def restore_archive(archive_name: str) -> str:
        lines = read_table(spark, data_dir, archive_name)
        return restore_files(
            lines, f"{scratch_dir}/{ARCHIVE_LAYOUTS[archive_name].name}"
        )

    return map_concurrently(spark, restore_archive, archive_names)


def stage_stream_files(
    spark: SparkSession, data_dir: str, archive_name: str, num_batches: int = 3
) -> FileStreamSource:
    """Restore an archive to files and return a stream source of about `num_batches` batches."""
    (source_dir,) = restore_archives(spark, data_dir, archive_name)
    _, num_files = HadoopPath(spark, source_dir).size()
    return FileStreamSource(
        source_dir, files_per_batch=get_partition_count(num_files - 1, num_batches)
    )


def load_catalog_and_stage_ratings(store: Store, data_dir: str) -> FileStreamSource:
    """Load the CSV movies into the store and stage the CSV rating files for streaming ingestion."""
    spark = store.spark
    _, ratings_source = run_concurrently(
        spark,
        lambda: load_catalog(
            store, *restore_archives(spark, data_dir, "movie_csv_lines")
        ),
        lambda: stage_stream_files(spark, data_dir, "rating_csv_lines"),
    )
    return ratings_source


def read_archived_delivery(
    spark: SparkSession, data_dir: str, archive_name: str
) -> Delivery:
    return Delivery.from_archive(
        read_table(spark, data_dir, archive_name), ARCHIVE_LAYOUTS[archive_name]
    )


def restore_database(spark: SparkSession, data_dir: str) -> DocumentDatabase:
    """Restore movies and ratings from the document dump into a database of JSON Lines files."""
    scratch_dir = allocate_scratch_folder(spark, "database").location
    dump = read_table(spark, data_dir, "store_docs")

    def restore_collection(name: str) -> None:
        dump.filter(dump.collection_name == name).select("doc").write.text(
            f"{scratch_dir}/{name}"
        )

    map_concurrently(spark, restore_collection, ["movies", "ratings"])
    return DocumentDatabase(spark, "json", {"path": f"{scratch_dir}/{{collection}}"})


def create_store_from_inputs(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a temporary store seeded with the given input tables, which are read in place."""
    store = Store.temporary(spark)
    for table in tables:
        store.adopt(table, get_table_path(data_dir, table), INPUT_SCHEMAS[table])
    return store


def load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel.from_saved(
        *read_tables(spark, data_dir, "user_factors", "movie_factors")
    )
