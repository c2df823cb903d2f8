"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(instant: ColumnOrName, duration: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + duration)


def to_whole_units(duration: Column, unit: int) -> Column:
    """Convert `duration` to whole units using integer floor division."""
    return F.call_function("div", duration - F.pmod(duration, F.lit(unit)), F.lit(unit))


def period_start(instant: ColumnOrName, period_micros: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned period of length `period_micros`."""
    return add_micros(instant, -F.pmod(F.unix_micros(instant), F.lit(period_micros)))


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        to_whole_units(F.unix_micros(instant), DAY).cast("int")
    )


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")
