"""Extraction job: copy records from the ticket service to the landing zone with at-least-once delivery."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from ticketmill.functions.times import as_utc
from ticketmill.sources.cursor import Cursor
from ticketmill.sources.landing import LandingZone, run_id
from ticketmill.sources.paging import read_pages
from ticketmill.sources.retry import DEFAULT_RETRY, RetryPolicy, ServiceError
from ticketmill.sources.tickets import (
    CREATION_FIELD,
    PAGE_SIZE,
    IncrementalScan,
    TicketService,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractOptions:
    """Options for reading from the ticket service.

    A cursor on the creation time misses later closures and late-arriving records. To capture them, use
    the update time and set ``lookback`` to reread a window before the cursor. A long backfill lands data and
    commits the cursor every ``days_per_commit`` days, which limits in-flight data and the work lost in a crash.
    """

    cursor_column: str = CREATION_FIELD
    lookback: timedelta = timedelta(0)
    page_size: int = PAGE_SIZE
    days_per_commit: int = 183
    retry: RetryPolicy = DEFAULT_RETRY


@dataclass(frozen=True)
class ExtractSummary:
    """Fetch counts and cursor positions for one extraction run."""

    run_id: str
    resumed_from: datetime
    until: datetime
    chunk_count: int
    record_count: int
    page_count: int
    new_cursor: datetime


def extract(
    service: TicketService,
    landing: LandingZone,
    start: datetime,
    run_time: datetime,
    options: ExtractOptions = ExtractOptions(),
    stop_at: datetime | None = None,
) -> ExtractSummary:
    """Land the records after the cursor (or ``start``) up to ``run_time``, or ``stop_at`` if earlier.

    The cursor advances only after records have landed, and is unchanged if there are none. If a run crashes
    between the two steps, the next run lands them again and silver deduplicates them. If a request fails
    permanently, the preceding days still land and advance the cursor, then :class:`ServiceError` is raised.
    """
    start, run_time = as_utc(start), as_utc(run_time)
    cursor = Cursor(landing, start, options.cursor_column)
    resumed_from = cursor.position()
    after = max(start, resumed_from - options.lookback).replace(microsecond=0)
    until = min(run_time, as_utc(stop_at or run_time)).replace(microsecond=0)

    record_count = page_count = 0
    for batch_after, batch_until in _split_time_range(
        after, until, options.days_per_commit
    ):
        scan = IncrementalScan(
            batch_after, batch_until, run_time, options.cursor_column, options.page_size
        )
        fetched = read_pages(landing.spark, service, scan, options.retry)
        if fetched.sizes and fetched.newest is None:
            raise ServiceError(
                f"no record has a readable {options.cursor_column}, so the cursor cannot move"
            )
        if fetched.sizes:
            fetched.land(landing)
            cursor.advance(fetched.newest)
        record_count = record_count + sum(fetched.sizes.values())
        page_count = page_count + sum(fetched.page_counts())
        log.info(
            "run %s has landed %d records, up to %s",
            run_id(run_time),
            record_count,
            cursor.position(),
        )
        fetched.or_raise()

    chunk_count = sum(1 for _ in _split_time_range(after, until, days=1))
    summary = ExtractSummary(
        run_id(run_time),
        resumed_from,
        until,
        chunk_count,
        record_count,
        page_count,
        cursor.position(),
    )
    log.info("extraction finished: %s", summary)
    return summary


def _split_time_range(
    after: datetime, until: datetime, days: int
) -> Iterator[tuple[datetime, datetime]]:
    """Split the range into consecutive intervals, with a boundary at midnight every ``days`` days."""
    first_midnight = datetime.combine(after.date(), time())
    offsets = range(days, (until - first_midnight).days + 1, days)
    bounds = [
        after,
        *(first_midnight + timedelta(days=offset) for offset in offsets),
        until,
    ]
    return (
        interval for interval in zip(bounds, bounds[1:]) if interval[0] < interval[1]
    )
