"""Column expressions derived from a ticket's ``created_at`` and ``closed_at``.

Resolution times are reported in hours to two decimal places. They are computed as integer *centihours*
(hundredths of an hour, 36 seconds each), so that rounding and medians are exact.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.times import timestamp_literal, count_whole_periods

# Maximum plausible resolution time: five years of 365.25 days.
MAX_DURATION_SECONDS = 157_788_000

_DURATION_SECONDS_SQL = "(unix_seconds(closed_at) - unix_seconds(created_at))"


def is_open() -> Column:
    """Return whether ``closed_at`` is null. The status column is too unreliable to identify open tickets."""
    return F.expr("closed_at IS NULL")


def is_closed() -> Column:
    """Return whether ``closed_at`` is set."""
    return F.expr("closed_at IS NOT NULL")


def is_chronological() -> Column:
    """Return whether the ticket is open or was closed at or after its creation time."""
    return F.expr("closed_at IS NULL OR closed_at >= created_at")


def duration_seconds() -> Column:
    """Return seconds from ``created_at`` to ``closed_at``, both truncated to seconds, or null if either is null."""
    return F.expr(_DURATION_SECONDS_SQL)


def is_duration_valid(max_seconds: int = MAX_DURATION_SECONDS) -> Column:
    """Return whether the duration is between 0 and ``max_seconds``, inclusive. A null duration is valid."""
    return F.expr(f"coalesce({_duration_in_range_sql(max_seconds)}, true)")


def centihours(max_seconds: int = MAX_DURATION_SECONDS) -> Column:
    """Return the duration in hundredths of an hour, rounded half up, or null if it is missing or invalid."""
    return F.expr(
        f"CASE WHEN {_duration_in_range_sql(max_seconds)} THEN ({_DURATION_SECONDS_SQL} + 18) DIV 36 END"
    )


def to_hours(duration_centihours: Column | str) -> Column:
    """Convert centihours to hours with two decimal places, rounding up any half centihour from a median."""
    return F.ceil(duration_centihours) / 100


def age_hours(as_of: datetime) -> Column:
    """Return whole hours from ``created_at`` to ``as_of``, truncated toward zero."""
    return count_whole_periods(
        "created_at", timestamp_literal(as_of), timedelta(hours=1)
    )


def _duration_in_range_sql(max_seconds: int) -> str:
    return (
        f"{_DURATION_SECONDS_SQL} >= 0 AND {_DURATION_SECONDS_SQL} <= {max_seconds:d}"
    )
