"""Paginate through a scan's daily chunks and write each page to the landing zone as one file."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.times import as_utc, timestamp_literal
from ticketmill.sources.landing import LandingZone, page_path
from ticketmill.sources.restore import write_files
from ticketmill.sources.retry import (
    DEFAULT_RETRY,
    RetryResult,
    RetryPolicy,
    ServiceError,
    send_with_retries,
)
from ticketmill.sources.tickets import IncrementalScan, TicketService


@dataclass(frozen=True)
class FetchResult:
    """The fully fetched chunks of a scan. If ``failure`` is set, only those before the first incomplete chunk.

    ``records`` has one row per record: ``chunk_start``, ``page_no``, ``row_offset`` (within the chunk), ``row_id``,
    ``cursor_time`` and ``line``. ``sizes`` is the record count per chunk and ``newest`` is the latest ``cursor_time``.
    """

    scan: IncrementalScan
    records: DataFrame
    sizes: dict[datetime, int]
    newest: datetime | None
    failure: ServiceError | None

    def page_counts(self) -> list[int]:
        """Return the number of non-empty pages for each chunk in ``sizes``."""
        return [math.ceil(size / self.scan.page_size) for size in self.sizes.values()]

    def or_raise(self) -> FetchResult:
        """Return this result, or raise ``failure`` if it is set."""
        if self.failure:
            raise self.failure
        return self

    def land(self, landing: LandingZone) -> None:
        """Write each page as one gzipped file, numbered chronologically after the run's existing files."""
        first_pages = accumulate(
            self.page_counts()[:-1], initial=landing.next_page(self.scan.clock)
        )
        page_offsets = landing.spark.createDataFrame(
            pa.table({"chunk_start": list(self.sizes), "first_page": list(first_pages)})
        )
        by_page = self.records.repartition("chunk_start", "page_no").join(
            F.broadcast(page_offsets), "chunk_start"
        )
        path = page_path(self.scan.clock, F.col("first_page") + F.col("page_no"))
        write_files(
            by_page.sortWithinPartitions("chunk_start", "page_no", "row_offset").select(
                path, "line"
            ),
            landing,
        )


def read_pages(
    spark: SparkSession,
    service: TicketService,
    scan: IncrementalScan,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> FetchResult:
    """Paginate through each chunk of the scan until a page is partial or empty, or a request fails permanently.

    Chunks are fetched in parallel, in rounds. The first round requests the pages that the service expects.
    If a chunk's last page is full, the next round roughly doubles its page range, so even a day with a third of all
    records is spread over many tasks and few rounds. Only one row per day and round is collected to the driver.
    """
    chunks, send, is_reliable = service.pager(spark, scan)
    bounds = ("chunk_start", "chunk_end")
    page_size = scan.page_size
    pending_chunks = chunks.selectExpr(
        *bounds,
        "0 AS first_page",
        f"int(expected_records DIV {page_size}) AS last_page",
    )
    round_records, round_stats = [], []
    while True:
        requests = pending_chunks.selectExpr(
            *bounds, "last_page", "explode(sequence(first_page, last_page)) AS page_no"
        )
        if is_reliable:
            responses = RetryResult(send(requests), failed=F.lit(False), failure=None)
        else:
            responses = send_with_retries(requests, send, retry, stop_on_refusal=True)
        round_records.append(responses.rows.filter("position IS NOT NULL"))
        chunk_stats = responses.rows.groupBy(*bounds, "last_page").agg(
            F.count("position").alias("records"),
            F.max("cursor_time").alias("newest"),
            F.bool_or(
                responses.failed
                | F.expr(f"page_no = last_page AND position <=> {page_size - 1}")
            ).alias("open"),
        )
        round_stats.append(chunk_stats.toArrow())
        incomplete_chunks = round_stats[-1].filter(round_stats[-1]["open"])
        if responses.failure or not len(incomplete_chunks):
            break
        next_pages = "last_page + 1 AS first_page", "2 * (last_page + 1) AS last_page"
        pending_chunks = spark.createDataFrame(incomplete_chunks).selectExpr(
            *bounds, *next_pages
        )

    cutoff = min(
        map(as_utc, incomplete_chunks["chunk_start"].to_pylist()), default=scan.until
    )
    all_stats = (
        pa.concat_tables(round_stats, promote_options="default")
        .sort_by("chunk_start")
        .to_pylist()
    )
    completed_stats = [
        chunk
        for chunk in all_stats
        if chunk["records"] and as_utc(chunk["chunk_start"]) < cutoff
    ]
    chunk_sizes = Counter()
    for chunk in completed_stats:
        chunk_sizes[chunk["chunk_start"]] += chunk["records"]
    max_cursor_time = max(
        (as_utc(chunk["newest"]) for chunk in completed_stats if chunk["newest"]),
        default=None,
    )

    offset = f"bigint(page_no) * {page_size} + position AS row_offset"
    records = reduce(DataFrame.union, round_records).filter(
        F.col("chunk_start") < timestamp_literal(cutoff)
    )
    records = records.selectExpr(
        "chunk_start", "page_no", offset, "row_id", "cursor_time", "line"
    )
    return FetchResult(scan, records, chunk_sizes, max_cursor_time, responses.failure)
