"""Arithmetic on timezone-naive UTC timestamps.

Built-ins such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, trunc, unix_micros

from pumpledger.schemas import TIMESTAMP

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | str) -> Column:
    """Create a timestamp literal from a naive datetime or an ISO string."""
    return lit(str(value)).cast(TIMESTAMP)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + lit(timedelta(microseconds=1)) * micros


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return from_epoch_micros(unix_micros(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_hours(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch; cheap to compute and non-decreasing over time."""
    return (timestamp - timestamp_literal(EPOCH)).cast("interval hour").cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day(timestamp).cast(TIMESTAMP) + lit(timedelta(hours=1)) * hour(timestamp)


def day(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day(timestamp), "month")
