"""File formats supported by the table store, configured for lossless round trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, unix_micros, when

# By default, the text formats truncate timestamps to milliseconds. CSV also trims whitespace,
# splits rows at embedded newlines and reads empty strings as null.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
}
FORMAT_DEFAULTS = {
    "parquet": {},
    "orc": {},
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": "\N{SYMBOL FOR NULL}",
    },
}


def get_format_options(format: str, overrides: dict[str, str] | None) -> dict[str, str]:
    if format not in FORMAT_DEFAULTS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMAT_DEFAULTS)}, not {format!r}"
        )
    return FORMAT_DEFAULTS[format] | (overrides or {})


def validate_for_format(format: str, df: DataFrame) -> DataFrame:
    """Reject unsupported column types and add write-time checks for values the format corrupts."""
    for name, dtype in df.dtypes:
        if format == "csv" and dtype.startswith(("array", "map", "struct", "binary")):
            raise ValueError(f"CSV cannot hold the column {name!r} of type {dtype}")
        if format == "orc" and dtype == "timestamp":
            error_expr = raise_error(
                "ORC cannot hold an instant in the last second of 1969"
            )
            is_unsupported = unix_micros(name).between(-999_999, -1)
            df = df.withColumn(
                name, when(is_unsupported, error_expr).otherwise(col(name))
            )
    return df
