"""Parse delimited text fields into typed values. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import split, timestamp_micros, timestamp_seconds, when

from reelrank.functions.ratings import is_finite

_DIGITS = r"^[0-9]+\z"
_DECIMAL_NUMBER = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_EPOCH_SECONDS = r"^[0-9]{1,11}\z"

# Valid timestamp range in epoch microseconds: the start of year 1 to the end of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a signed 64-bit integer."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and space padding."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds as a timestamp in years 1 to 9999, rounded to the nearest microsecond.

    Fractional values are cast to decimal because doubles lose microseconds on distant dates.
    Extreme exponents are handled before that cast, which would otherwise expand them in full.
    """
    magnitude = F.abs(parse_number(text))
    exact_micros = (text.try_cast("decimal(18, 6)") * 1_000_000).cast("bigint")
    micros = when(magnitude < 1e-7, 0).when(magnitude < 1e12, exact_micros)
    return when(
        text.rlike(_EPOCH_SECONDS), timestamp_seconds(text.try_cast("bigint"))
    ).when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def non_empty(text: Column) -> Column:
    return when(text != "", text)


def parse_genres(text: Column) -> Column:
    """Split pipe-delimited text, preserving order, duplicates, whitespace and empty elements."""
    return split(non_empty(text), r"\|")
