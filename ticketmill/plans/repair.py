"""Gap repair job: backfill late-arriving records that were published after the cursor advanced past them."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.sources.chunks import chunk_day
from ticketmill.sources.landing import LandingZone, parse_landed_records
from ticketmill.sources.paging import read_pages
from ticketmill.sources.retry import DEFAULT_RETRY, RetryPolicy
from ticketmill.sources.tickets import IncrementalScan, TicketService
from ticketmill.storage.scratch import materialize_measured

log = logging.getLogger(__name__)

_TICKET_KEY_EXPR = "trim(unique_key) AS ticket_key"


def repair_gaps(
    service: TicketService,
    landing: LandingZone,
    scan: IncrementalScan,
    expected: DataFrame,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> None:
    """Backfill records in ``expected`` (``unique_key``, ``cursor_time``) whose keys are not in the landing zone.

    Only the daily chunks with missing records are refetched. The cursor is not updated, and the
    repair is idempotent.
    """
    expected_keys_df = expected.select(
        F.expr(_TICKET_KEY_EXPR), chunk_day(F.col("cursor_time")).alias("day")
    ).distinct()
    landed_keys_df = (
        parse_landed_records(landing.lines(), ["unique_key"])
        .selectExpr(_TICKET_KEY_EXPR)
        .distinct()
    )
    # Force a sort-merge join: keys compress so well that file size is a poor estimate of broadcast size.
    missing_keys_df = expected_keys_df.join(
        landed_keys_df.hint("merge"), "ticket_key", "left_anti"
    )
    gaps_df, gap_metrics = materialize_measured(
        missing_keys_df, "gaps", days=F.collect_set("day")
    )
    log.info(
        "%d tickets on %d days have never landed",
        gap_metrics["row_count"],
        len(gap_metrics["days"]),
    )
    if not gap_metrics["days"]:
        return
    fetch_result = read_pages(
        landing.spark, service, replace(scan, days=tuple(gap_metrics["days"])), retry
    )
    if fetch_result.sizes:
        keyed_df = fetch_result.records.selectExpr(
            "*", "json_tuple(line, 'unique_key') AS unique_key"
        ).selectExpr("*", _TICKET_KEY_EXPR)
        replace(
            fetch_result,
            records=keyed_df.join(gaps_df.hint("merge"), "ticket_key", "left_semi"),
        ).land(landing)
    fetch_result.or_raise()
