"""Helpers for adding result columns to a DataFrame without column name collisions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.kernels.text import iter_text_chunks

WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES` for the rest of the session.

    Spark allows 64 MB, and each task holds several off-heap copies of a batch. With long texts
    this adds up to hundreds of megabytes per executor without improving throughput.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def document_key() -> Column:
    """Build a document key that sorts by `doc_id` (nulls last), then by a hash of `text`.

    Rows that match on both are the same document. The key is never null, so it is a safe join key.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("id"),
        xxhash64("doc_id", "text").alias("digest"),
    )


def fold(num_folds: int) -> Column:
    """Hash `doc_id` to a deterministic fold index below `num_folds`, or null if the id is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def wrap_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add `temp_columns` without name collisions."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unwrap_row(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing any columns of the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return wrapped_df.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, results: Column) -> DataFrame:
    """Add each field of the struct `results` as a column."""
    wrapped_df = wrap_row(df, results=results)
    names = wrapped_df.schema["results"].dataType.names
    return unwrap_row(wrapped_df, **{name: col("results")[name] for name in names})


def map_texts(
    text: Column | str,
    kernel: Callable[..., list],
    return_type: str,
    *extra_columns: Column
) -> Column:
    """Apply `kernel` to a text column in chunks of bounded size.

    The kernel takes a list of texts plus one list of values per extra column, and returns a list.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                kernel(texts, *(column[rows].to_pylist() for column in columns[1:])),
                arrow_type,
            )
            for rows, texts in iter_text_chunks(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    text_column = (col(text) if isinstance(text, str) else text).cast("string")
    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and runs it twice.
    return apply_kernel.asNondeterministic()(text_column, *extra_columns)
