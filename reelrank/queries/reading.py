"""Jobs that parse delimited files and schemaless documents into typed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, size

from reelrank.functions.movies import format_genres
from reelrank.operators.stacking import union_with_label
from reelrank.queries.inputs import ARCHIVE_LAYOUTS, restore_archives
from reelrank.runtime import ScratchScope
from reelrank.sources.delimited import (
    Delivery,
    get_malformed_lines,
    read_movies,
    read_ratings,
)
from reelrank.sources.documents import Collections, infer_schemas
from reelrank.sources.layouts import data_lines, parse_lines
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the CSV movie files, handling quoted titles."""
    return _with_genre_text(
        _read_files(spark, data_dir, "movie_csv_lines", read_movies)
    )


def read_movies_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the Latin-1 `::`-delimited movie files."""
    return _with_genre_text(
        _read_files(spark, data_dir, "movie_dat_lines", read_movies)
    )


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the CSV rating files, mapping columns by position, not header name."""
    return _read_files(spark, data_dir, "rating_csv_lines", read_ratings)


def read_ratings_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the `::`-delimited rating files."""
    return _read_files(spark, data_dir, "rating_dat_lines", read_ratings)


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the IDs and rating of each CSV rating line, setting only the invalid fields to null."""
    lines = _parse_archive_lines(spark, data_dir, "rating_csv_lines")
    return lines.select("line_id", "userid", "movieid", "rating")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch seconds in `::`-delimited rating lines to timestamps, or null if invalid."""
    return _parse_archive_lines(spark, data_dir, "rating_dat_lines").select(
        "line_id", "ts"
    )


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each CSV movie line's genres, untrimmed, with their 1-based position in `place`."""
    lines = _parse_archive_lines(spark, data_dir, "movie_csv_lines")
    exploded_df = lines.select(
        "line_id", posexplode_outer("genres").alias("place", "genre")
    )
    return exploded_df.filter("place IS NOT NULL").withColumn("place", col("place") + 1)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines in either format that would fail a strict load, with location and reason."""
    rejected_by_archive = {
        archive_name: get_malformed_lines(
            read_table(spark, data_dir, archive_name), layout
        )
        for archive_name, layout in ARCHIVE_LAYOUTS.items()
    }
    store = Store.temporary(spark)
    store.write(
        "quarantine", union_with_label("source", rejected_by_archive), mode="overwrite"
    )
    return store.read("quarantine").drop("content")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse documents into typed rows and quarantine those that cannot be parsed."""
    store = Store.temporary(spark)
    with ScratchScope() as scope, store.update() as update:
        collections = Collections(read_table(spark, data_dir, "store_docs"))
        update.append(
            "document_quarantine", collections.rejects.filter("reason = 'unreadable'")
        )
        return scope.keep(collections.rows.withColumn("genres", format_genres()))


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's fields and their observed types to detect schema drift."""
    return infer_schemas(read_table(spark, data_dir, "store_docs"))


def _read_files(
    spark: SparkSession,
    data_dir: str,
    archive_name: str,
    reader: Callable[..., Delivery],
) -> DataFrame:
    store = Store.temporary(spark)
    with ScratchScope() as scope, store.update() as update:
        delivery = reader(spark, *restore_archives(spark, data_dir, archive_name))
        update.append("quarantine", delivery.rejects)
        return scope.keep(delivery.rows)


def _parse_archive_lines(
    spark: SparkSession, data_dir: str, archive_name: str
) -> DataFrame:
    layout = ARCHIVE_LAYOUTS[archive_name]
    return data_lines(
        parse_lines(read_table(spark, data_dir, archive_name), layout), layout
    )


def _with_genre_text(movies: DataFrame) -> DataFrame:
    return movies.withColumns({"genres": format_genres(), "n_genres": size("genres")})
