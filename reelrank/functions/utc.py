"""Extract UTC calendar fields from timestamps, regardless of the session or host time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, unix_micros

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts_col: str) -> Column:
    micros = f"unix_micros({ts_col})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")


def utc_week(ts_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(ts_col), "week")


def utc_month(ts_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(ts_col), "month")


def utc_year(ts_col: str) -> Column:
    return F.year(utc_date(ts_col))


def year_start(year: int) -> Column:
    """Return the start of a UTC year as a constant timestamp, allowing predicate pushdown."""
    return expr(f"make_timestamp_ltz({year}, 1, 1, 0, 0, 0, 'UTC')")


def in_year(ts_col: str, year: int) -> Column:
    return (col(ts_col) >= year_start(year)) & (col(ts_col) < year_start(year + 1))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return elapsed microseconds. Unlike interval arithmetic, this is unaffected by DST."""
    return unix_micros(end_col) - unix_micros(start_col)
