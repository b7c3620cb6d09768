"""Column expressions for timestamps and UTC dates, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    rint,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds, possibly fractional, to a timestamp rounded to the nearest microsecond."""
    return timestamp_micros(rint(seconds * MICROS_PER_SECOND).try_cast("long"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they would depend on the system time zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, using epoch-aligned buckets of width `seconds`."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
