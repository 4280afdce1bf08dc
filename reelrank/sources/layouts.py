"""The four delimited file layouts, and parsers that turn lines into typed rows or reject reasons.

Lines are split with column expressions instead of Spark's CSV parser, which repairs broken quoting,
truncates titles containing the delimiter, and skips validation of pruned columns. The loader needs
to detect all three cases.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from reelrank.functions.fields import (
    non_empty,
    parse_epoch,
    parse_genres,
    parse_id,
    parse_number,
)

# Possessive quantifiers prevent the regex engine from recursing on very long titles.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_MOVIE_CSV_LINE_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z"
)
_MOVIE_DAT_LINE_PATTERN = r"(?s)^(.*?)::(.*)::(.*)\z"


@dataclass(frozen=True)
class Field:
    """A column's name, type and parser. `fault` is the reject reason if parsing returns null."""

    name: str
    type: str
    parse: Callable[[Column], Column]
    fault: str


@dataclass(frozen=True)
class FileLayout:
    """A delimited file layout. `split` returns a line's raw fields, or null if it doesn't match."""

    name: str
    fields: tuple[Field, ...]
    split: Callable[[Column], Column]
    header: bool
    encoding: str = "utf-8"

    @property
    def format(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


def _split_movie_line(pattern: str, line: Column) -> Column:
    raw_fields = [regexp_extract(line, pattern, group) for group in (1, 2, 3)]
    return when(line.rlike(pattern), array(*raw_fields))


def _split_rating_line(delimiter: str, line: Column) -> Column:
    return F.split(line, delimiter)


def _with_csv_unquoting(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Wrap a parser so quoted fields are first unquoted and their doubled quotes unescaped."""

    def parse_unquoted(text: Column) -> Column:
        unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return parser(when(text.startswith('"'), unquoted).otherwise(text))

    return parse_unquoted


def _parse_dat_title(text: Column) -> Column:
    return regexp_replace(text, r'(?s)^"(.+)"\z', "$1")


_RATING_FIELDS = (
    Field("userid", "bigint", parse_id, "id"),
    Field("movieid", "bigint", parse_id, "id"),
    Field("rating", "double", parse_number, "rating"),
    Field("ts", "timestamp", parse_epoch, "timestamp"),
)
RATINGS_CSV = FileLayout(
    "ratings.csv", _RATING_FIELDS, partial(_split_rating_line, ","), header=True
)
RATINGS_DAT = FileLayout(
    "ratings.dat", _RATING_FIELDS, partial(_split_rating_line, "::"), header=False
)
MOVIES_CSV = FileLayout(
    "movies.csv",
    (
        Field("movieid", "bigint", _with_csv_unquoting(parse_id), "id"),
        Field("title", "string", _with_csv_unquoting(non_empty), "title"),
        Field("genres", "array<string>", _with_csv_unquoting(parse_genres), "genres"),
    ),
    partial(_split_movie_line, _MOVIE_CSV_LINE_PATTERN),
    header=True,
)
MOVIES_DAT = FileLayout(
    "movies.dat",
    (
        Field("movieid", "bigint", parse_id, "id"),
        Field("title", "string", _parse_dat_title, "title"),
        Field("genres", "array<string>", parse_genres, "genres"),
    ),
    partial(_split_movie_line, _MOVIE_DAT_LINE_PATTERN),
    header=False,
    encoding="latin-1",
)

MOVIE_LAYOUTS = {"csv": MOVIES_CSV, "dat": MOVIES_DAT}
RATING_LAYOUTS = {"csv": RATINGS_CSV, "dat": RATINGS_DAT}


def _decode(raw_bytes: Column, encoding: str) -> Column:
    """Decode bytes to a string, returning null if they are invalid in the given encoding."""
    codec = codecs.lookup(encoding).name
    if codec == "utf-8":
        return try_validate_utf8(raw_bytes.cast("string"))
    text = decode(raw_bytes, "ISO-8859-1")
    if codec == "iso8859-1":
        return text
    latin1_chars = bytes(range(256)).decode("latin-1")
    codec_chars = bytes(range(256)).decode(codec, errors="replace")
    if len(codec_chars) != 256 or codec_chars[:128] != latin1_chars[:128]:
        raise ValueError(
            f"{encoding!r} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    text = translate(text, latin1_chars[128:], codec_chars[128:])
    return when(~text.contains("\N{REPLACEMENT CHARACTER}"), text)


def parse_lines(
    lines_df: DataFrame, layout: FileLayout, encoding: str | None = None
) -> DataFrame:
    """Replace `line` with the layout's typed columns and validation results, keeping all rows.

    `blank` flags lines that are empty or all spaces. For other lines, `reason` is the first
    validation error or null, and `content` holds the original bytes of a malformed line. `reason`
    depends on every field, so column pruning cannot change the validation result.
    """
    passthrough_columns = [column for column in lines_df.columns if column != "line"]
    raw_bytes = col("line").cast("binary")
    text = col("text")
    raw_fields = col("texts")
    is_blank = col("blank")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    typed_columns = {
        field.name: field.parse(get(raw_fields, index)).cast(field.type)
        for index, field in enumerate(layout.fields)
    }
    reason = (
        when(text.isNull(), "encoding")
        .when(is_blank, None)
        .when(raw_fields.isNull(), "fields")
    )
    for field in layout.fields:
        reason = reason.when(isnull(field.name), field.fault)
    return (
        lines_df.withColumn("text", _decode(raw_bytes, encoding or layout.encoding))
        .withColumn("text", text_without_cr)
        .withColumns({"texts": layout.split(text), "blank": trim(text).eqNullSafe("")})
        .withColumn("texts", when(size(raw_fields) == len(layout.fields), raw_fields))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn("content", when(isnotnull("reason"), raw_bytes))
        .select(*passthrough_columns, *layout.columns, "blank", "reason", "content")
    )


def data_lines(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Drop blank lines and, if the layout has a header, each file's first line."""
    if layout.header:
        parsed_df = parsed_df.filter("line_no <> 1")
    return parsed_df.filter("NOT blank").drop("blank")
