"""Restore input files from an archive table of lines so the file readers can load them.

Each file is restored in chunks, `<folder>/piece=<file name>@<first line number>/part-*`, so that
multiple tasks can write a large file in parallel. The readers report each chunk's lines with their
original file name and line numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

LINES_PER_PIECE = 250_000

_CHUNK_PATH_PATTERN = r"/piece=([^/]*)@([0-9]+)/[^/]*\z"


def restore_files(lines_df: DataFrame, folder: str) -> str:
    """Write `(file_name, line_no, line)` rows as files, byte for byte, and return `folder`.

    Gaps in the archive are padded with blank lines to preserve subsequent line numbers.
    """
    chunk_start = col("line_no") - (col("line_no") - 1) % LINES_PER_PIECE
    chunk_window = Window.partitionBy("piece").orderBy("line_no")
    gap_size = col("line_no") - coalesce(
        lag("line_no").over(chunk_window) + 1, chunk_start
    )
    padding = repeat(lit("\n"), gap_size.cast("int"))
    (
        lines_df.withColumn(
            "piece", concat_ws("@", _escape_file_name(col("file_name")), chunk_start)
        )
        .withColumn("value", concat(padding, col("line").cast("string")))
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "value")
        .write.partitionBy("piece")
        .text(folder, lineSep="\n")
    )
    return folder


def _escape_file_name(name: Column) -> Column:
    """Percent-encode a name, using `~` for `%` so Spark and file URIs do not escape it again."""
    return translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")


def extract_file_name(uri: Column) -> Column:
    """Return the original file name for the regular file or chunk at `uri`."""
    chunk_name = translate(regexp_extract(uri, _CHUNK_PATH_PATTERN, 1), "~", "%")
    base_name = replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    return url_decode(
        when(uri.rlike(_CHUNK_PATH_PATTERN), chunk_name).otherwise(base_name)
    )


def extract_folder_uri(uri: Column) -> Column:
    """Return the URI of the folder containing the input file or its restored chunks."""
    return regexp_replace(uri, rf"{_CHUNK_PATH_PATTERN}|/[^/]*\z", "")


def extract_first_line_number(uri: Column) -> Column:
    """Return the starting line number of the regular file or chunk at `uri`."""
    return coalesce(
        regexp_extract(uri, _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), lit(1)
    )
