"""Readers for movie and rating input files in CSV or `::`-delimited format."""

import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from reelrank.filesystem import HadoopPath
from reelrank.operators.joins import Lookup
from reelrank.runtime import (
    ScratchTable,
    checkpoint_with_metrics,
    get_partition_count,
    repartition_small_scan,
)
from reelrank.sources.archive import (
    extract_file_name,
    extract_first_line_number,
    extract_folder_uri,
)
from reelrank.sources.layouts import (
    MOVIE_LAYOUTS,
    RATING_LAYOUTS,
    FileLayout,
    data_lines,
    parse_lines,
)

# New files are ingested in batches because each scan must explicitly list the files it opens.
FILES_PER_DELIVERY = 5000

_FORMAT_SUFFIX_PATTERN = r"(?i)\.(csv|dat)(\.gz|\.bz2)?$"
_COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its file layout."""


@dataclass(frozen=True)
class Delivery:
    """A batch of files with the same layout, read and parsed exactly once into a scratch table.

    `lines` holds every data line with its `file_name`, `line_no` and validation result. `arrival`
    lists the columns that define arrival order. `rows` holds the valid, typed records and `rejects`
    the malformed lines. Lines read from disk also have a `file_id` referencing `files`, which
    distinguishes files with the same name in different folders. When used as a context manager,
    it drops its scratch table on exit.
    """

    layout: FileLayout
    lines: DataFrame
    files: DataFrame
    arrival: list[str]
    _parsed: ScratchTable

    @classmethod
    def from_scan(
        cls, scan_df: DataFrame, layout: FileLayout, encoding: str | None = None
    ) -> "Delivery":
        """Parse the output of `scan_lines`, or one batch of it."""
        indexed_df = scan_df.withColumns(
            {
                "split": xxhash64("uri", "offset"),
                "position": monotonically_increasing_id(),
            }
        )
        parsed_table = ScratchTable(parse_lines(indexed_df, layout, encoding))
        has_data_line_bom = expr(f"marked_at + shift > {int(layout.header)}")
        split_lookup = Lookup(
            _compute_split_line_offsets(parsed_table.frame),
            "split",
            marked=count_if(has_data_line_bom),
        )
        if split_lookup.measured["marked"]:
            parsed_table.drop()
            restored_line = expr(r"if(position = marked_at, '\uFEFF' || line, line)")
            indexed_df = (
                split_lookup.join(indexed_df)
                .withColumn("line", restored_line)
                .select(indexed_df.columns)
            )
            parsed_table = ScratchTable(parse_lines(indexed_df, layout, encoding))
        order_columns = ["folder", "file_name", "line_no"]
        numbered_df = (
            split_lookup.join(parsed_table.frame)
            .withColumn("line_no", col("position") + col("shift"))
            .select(
                "file_id", *order_columns, *layout.columns, "blank", "reason", "content"
            )
        )
        files_df = split_lookup.table.select(
            "file_id", "folder", "file_name"
        ).distinct()
        return cls(
            layout,
            data_lines(numbered_df, layout),
            files_df,
            order_columns,
            parsed_table,
        )

    @classmethod
    def from_archive(cls, lines_df: DataFrame, layout: FileLayout) -> "Delivery":
        """Parse a `(line_id, file_name, line_no, line)` table without restoring its files."""
        parsed_table = ScratchTable(
            parse_lines(repartition_small_scan(lines_df), layout)
        )
        files_df = lines_df.select("file_name").distinct()
        return cls(
            layout,
            data_lines(parsed_table.frame, layout),
            files_df,
            ["line_id"],
            parsed_table,
        )

    @property
    def rows(self) -> DataFrame:
        return self.lines.filter("reason IS NULL").select(*self.layout.columns)

    @property
    def rejects(self) -> DataFrame:
        return self.lines.filter("reason IS NOT NULL").select(
            lit(self.layout.name).alias("source"),
            "file_name",
            "line_no",
            "reason",
            "content",
        )

    def require_well_formed(self) -> None:
        reject = self.rejects.orderBy("file_name", "line_no").first()
        if reject is not None:
            raise MalformedLineError(
                f"{reject.file_name}, line {reject.line_no}: bad {reject.reason}"
            )

    def __enter__(self) -> "Delivery":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parsed.drop()


def _compute_split_line_offsets(parsed_df: DataFrame) -> DataFrame:
    """Return each input split's file metadata and offset (`shift`) from position to line number.

    A single task reads each split sequentially, so positions within it are consecutive. Summing
    the line counts of a file's preceding splits gives line numbers without shuffling the lines.

    A byte order mark (BOM) makes a data line malformed, but Spark's text source strips it. In an
    uncompressed file, a BOM is detected when the file size exceeds the total size of its lines.
    `marked_at` then holds the position of the affected line.
    """
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = extract_first_line_number(col("uri")) + coalesce(
        F.sum("lines").over(preceding_splits), lit(0)
    )
    unread_bytes = col("file_size") - F.sum("bytes").over(Window.partitionBy("uri"))
    has_bom = (
        (unread_bytes > 0)
        & (col("offset") == 0)
        & ~col("uri").rlike(_COMPRESSION_SUFFIX_PATTERN)
    )
    return (
        parsed_df.groupBy("split", "uri", "offset", "file_size")
        .agg(
            *map(
                expr,
                ["min(position) AS start", "count(*) AS lines", "sum(bytes) AS bytes"],
            )
        )
        .withColumn("marked_at", when(has_bom, col("start")))
        .withColumn("shift", first_line_no - col("start"))
        .transform(_with_file_metadata)
        .select("split", "file_id", "folder", "file_name", "shift", "marked_at")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    uri = col("uri")
    metadata_df = df.withColumns(
        {"folder": extract_folder_uri(uri), "file_name": extract_file_name(uri)}
    )
    return metadata_df.withColumn("file_id", xxhash64("folder", "file_name"))


def get_malformed_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return an archive's malformed lines with their `reason` and `content` in a single scan."""
    parsed_df = data_lines(parse_lines(lines_df, layout), layout)
    # A plain filter would be pushed down below the parsing step, repeating it for every check.
    reason = expr("explode(if(reason IS NULL, NULL, array(reason))) AS reason")
    return parsed_df.select("line_id", "file_name", "line_no", reason, "content")


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the raw lines under `path`, each with its file `uri` and input split `offset`."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS line",
        "octet_length(value) + 1 AS bytes",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS offset",
        "_metadata.file_size",
    )


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect `csv` or `dat` from the suffix of `path`, or else the suffix all its files share."""
    if path_match := re.search(_FORMAT_SUFFIX_PATTERN, path.rstrip("/")):
        return path_match[1].lower()
    if sample_match := re.search(
        _FORMAT_SUFFIX_PATTERN, HadoopPath(spark, path).any_file_name()
    ):
        suffix = lower(regexp_extract("uri", _FORMAT_SUFFIX_PATTERN, 1))
        if not _files(spark, path).filter(suffix != sample_match[1].lower()).count():
            return sample_match[1].lower()
    raise ValueError(f"{path} must hold either .csv files or .dat files")


def read_movies(
    spark: SparkSession,
    path: str,
    *,
    format: str | None = None,
    encoding: str | None = None,
    strict: bool = False,
) -> Delivery:
    """Read movies from a file, folder or glob. CSV defaults to UTF-8 and `.dat` to Latin-1.

    With `strict`, a malformed line raises `MalformedLineError`.
    """
    layout = MOVIE_LAYOUTS[format or detect_format(spark, path)]
    return _validate_delivery(
        Delivery.from_scan(scan_lines(spark.read, path), layout, encoding), strict
    )


def read_ratings(
    spark: SparkSession, path: str, *, format: str | None = None, strict: bool = False
) -> Delivery:
    """Read ratings from a file, folder or glob. With `strict`, raise on a malformed line."""
    layout = RATING_LAYOUTS[format or detect_format(spark, path)]
    return _validate_delivery(
        Delivery.from_scan(scan_lines(spark.read, path), layout), strict
    )


def read_new_ratings(
    spark: SparkSession, path: str, known_files_df: DataFrame
) -> Iterator[Delivery]:
    """Yield batches of rating files that are not listed in `known_files_df`.

    An anti join on `folder` and `file_name` excludes known files, so they are never opened.
    """
    layout = RATING_LAYOUTS[detect_format(spark, path)]
    scan_df = scan_lines(spark.read, path)
    new_files_df = _with_file_metadata(_files(spark, path)).join(
        known_files_df, ["folder", "file_name"], "anti"
    )
    new_files_df, metrics = checkpoint_with_metrics(
        new_files_df.select("file_id", "uri")
    )
    num_batches = get_partition_count(metrics["rows"], FILES_PER_DELIVERY)
    for batch_index in range(num_batches):
        if files := new_files_df.filter(
            pmod("file_id", lit(num_batches)) == batch_index
        ).collect():
            yield Delivery.from_scan(
                scan_df.filter(col("uri").isin([f.uri for f in files])), layout
            )


def _files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS uri")


def _validate_delivery(delivery: Delivery, strict: bool) -> Delivery:
    with ExitStack() as cleanup_stack:
        cleanup_stack.push(delivery)
        if strict:
            delivery.require_well_formed()
        cleanup_stack.pop_all()
    return delivery
