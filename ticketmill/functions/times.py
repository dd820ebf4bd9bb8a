"""Date and timestamp helpers. Naive Python datetimes are always treated as UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.text import cast_if_matches

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to naive UTC. Collecting a timestamp would use the system time zone."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(moment).replace(tzinfo=timezone.utc))


def parse_timestamp(column: str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with optional fractional seconds. Invalid values become null."""
    return cast_if_matches(column, _TIMESTAMP_PATTERN, "timestamp")


def parse_date(column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid values become null."""
    return cast_if_matches(column, _DATE_PATTERN, "date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.date_trunc("month", timestamp)


def count_whole_periods(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the whole periods between two timestamps, truncating toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(period // _MICROSECOND)
    )


def time_bucket_index(column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    micros = width // _MICROSECOND
    return F.expr(
        f"(unix_micros({column}) - pmod(unix_micros({column}), {micros})) DIV {micros}"
    )
