"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas

INPUT_SCHEMAS = {
    "ratings": schemas.RATING_HISTORY,
    "movies": schemas.MOVIES,
    "movie_csv_lines": schemas.TEXT_LINES,
    "rating_csv_lines": schemas.TEXT_LINES,
    "movie_dat_lines": schemas.BINARY_LINES,
    "rating_dat_lines": schemas.TEXT_LINES,
    "store_docs": schemas.DOCUMENTS,
    "past_lists": schemas.PUBLISHED_LISTS,
    "user_factors": schemas.USER_FACTORS,
    "movie_factors": schemas.MOVIE_FACTORS,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
