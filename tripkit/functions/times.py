"""Date and time helpers for timezone-naive timestamps.

Several built-in functions, including ``date_trunc``, ``timestamp_diff`` and ``date_format``, convert a
``timestamp_ntz`` through the session time zone, which shifts it around DST transitions. These helpers do not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000

# Labels for the four six-hour buckets of a day, starting at midnight.
TIMES_OF_DAY = ("Late Night", "Morning", "Afternoon", "Evening")

# Matches exactly yyyy-MM-dd HH:mm:ss. Invalid calendar dates are rejected by the cast.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def week_start_date(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = F.to_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def week_start_timestamp(timestamp: Column | str = "departure_time") -> Column:
    """Truncate ``timestamp`` to Monday 00:00:00 of its week, aliased as ``week``."""
    return week_start_date(timestamp).cast("timestamp_ntz").alias("week")


def time_of_day(timestamp: Column | str = "departure_time") -> Column:
    """Return the six-hour bucket label for ``timestamp``, aliased as ``time_of_day``. Null input yields null."""
    labels = F.array(*map(F.lit, TIMES_OF_DAY))
    return F.get(labels, (F.hour(timestamp) / 6).cast("int")).alias("time_of_day")


def daily_average(weekly_count_col: str) -> Column:
    """Convert a weekly count to ``avg_trips_per_day``. Partial weeks are also divided by seven."""
    return (F.col(weekly_count_col) / DAYS_PER_WEEK).alias("avg_trips_per_day")


def epoch_micros(timestamp: Column) -> Column:
    """The microseconds from 1970-01-01 00:00:00 to ``time``."""
    return (
        (timestamp - midnight(date(1970, 1, 1))).cast("decimal(18,6)")
        * MICROS_PER_SECOND
    ).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """The whole seconds from 1970-01-01 00:00:00 to ``time``. Unlike :func:`epoch_micros`, this needs no decimals."""
    return (timestamp - midnight(date(1970, 1, 1))).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")
