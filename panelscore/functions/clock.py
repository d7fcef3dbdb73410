"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to_periods(micros: Column, period_micros: int) -> Column:
    """Divide microseconds by the period length, rounding towards negative infinity."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor_to_periods(F.unix_micros(timestamp), period_micros)


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch, consistent with ``period_index``."""
    return (day - date(1970, 1, 1)).days


def utc_ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_micros(period_index(timestamp, HOUR) * HOUR)
