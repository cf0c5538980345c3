"""Arithmetic on epoch seconds, always in UTC regardless of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tempoboard.rules import DAY


def is_within_last(column: str, seconds: int, as_of: int | Column) -> Column:
    """Return whether the timestamp is after ``as_of - seconds``, with no upper bound."""
    return F.col(column) > as_of - seconds


def floor_to(value: Column, step: int) -> Column:
    """Round the value down to a multiple of ``step``."""
    return value - F.pmod(value, step)


def ceil_to(value: Column, step: int) -> Column:
    """Round the value up to a multiple of ``step``."""
    return floor_to(value - 1, step) + step


def floor_div(value: Column, step: int) -> Column:
    """Floor-divide using integer arithmetic, so large values remain exact."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def utc_date(column: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(F.col(column), DAY).cast("int"))


def utc_month(column: str) -> Column:
    """Convert epoch seconds to the first day of their UTC month."""
    return F.trunc(utc_date(column), "month")


def iso_time(column: str) -> Column:
    """The time as text like ``2024-01-31T00:00:00+00:00``."""
    # date_format would apply the session time zone; casting a timestamp_ntz does not.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_str = F.timestamp_add("SECOND", column, epoch).cast("string")
    return F.concat(F.translate(timestamp_str, " ", "T"), F.lit("+00:00"))


def previous_day_value(column: str, partition_cols: Sequence[str]) -> Column:
    """Return the previous day's value, given one row per key and midnight ``as_of``."""
    window = Window.partitionBy(*partition_cols).orderBy("as_of")
    return F.when(
        F.lag("as_of").over(window) == F.col("as_of") - DAY, F.lag(column).over(window)
    )
