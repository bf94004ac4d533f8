"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def since_epoch(dt: datetime) -> timedelta:
    """Return the time elapsed since the Unix epoch. Naive datetimes are treated as UTC."""
    return dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_micros(since_epoch(dt))))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down (negative before the epoch)."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return F.timestamp_micros(index * to_micros(duration))


def utc_hour(timestamp: Column) -> Column:
    return period_start(period_index(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing the timestamp."""
    return F.trunc(utc_date(timestamp), "week")
