"""The paginated ticket service, backed by an HTTP API or an exported table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketmill.functions.json_text import split_array
from ticketmill.functions.times import timestamp_literal, parse_timestamp
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.ordering import add_row_number
from ticketmill.schema import SERVICE_FIELDS
from ticketmill.sources.chunks import chunk_day, split_into_days
from ticketmill.sources.retry import HTTP_OK, TRANSIENT_STATUSES, RequestSender
from ticketmill.sources.web import WebClient, build_url
from ticketmill.storage.scratch import materialize

# The service's maximum page size, per-page timeout in seconds, and default cursor field.
PAGE_SIZE = 50_000
TICKET_TIMEOUT = 120
CREATION_FIELD = "created_date"

_SERVICE_SORT_KEYS = ("cursor_time", "row_id")


@dataclass(frozen=True)
class IncrementalScan:
    """A scan, as of ``clock``, of the records whose ``column`` is in the range (``after``, ``until``].

    Timestamps are naive UTC. If set, ``days`` limits the scan to the chunks on those days, and
    ``fields`` limits it to those fields plus ``column``.
    """

    after: datetime
    until: datetime
    clock: datetime
    column: str = CREATION_FIELD
    page_size: int = PAGE_SIZE
    days: tuple[date, ...] | None = None
    fields: tuple[str, ...] | None = None

    def chunks(self, spark: SparkSession) -> DataFrame:
        """Return the ``chunk_start`` and ``chunk_end`` of each daily chunk."""
        days = split_into_days(
            spark.range(1, numPartitions=1),
            timestamp_literal(self.after),
            timestamp_literal(self.until),
        )
        return self.in_wanted_chunks(days.select("chunk_start", "chunk_end"))

    def in_wanted_chunks(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``chunk_start`` falls on one of the scan's ``days``, if set."""
        return (
            df
            if self.days is None
            else df.filter(F.col("chunk_start").cast("date").isin(list(self.days)))
        )


class Paginator(NamedTuple):
    """The chunks and page request sender that a service provides for one scan.

    ``chunks`` holds each chunk's bounds and its ``expected_records``, which is only a hint and may be 0.
    ``send`` takes requests (the bounds and a ``page_no``) and returns one row per record: its ``position``
    in the page, the service's ``row_id``, its ``cursor_time`` and the record as one JSON ``line``.
    A ``reliable`` paginator is deterministic and never fails, so its responses are not validated or materialized.
    """

    chunks: DataFrame
    send: RequestSender
    reliable: bool = False


class TicketService(Protocol):
    """Interface for paginated ticket sources."""

    def pager(self, spark: SparkSession, scan: IncrementalScan) -> Paginator:
        """Create a paginator for the scan."""


@dataclass(frozen=True)
class WebTicketService:
    """An open-data endpoint that takes ``$where``, ``$order``, ``$limit`` and ``$offset``."""

    url: str
    client: WebClient = WebClient(TICKET_TIMEOUT)

    def pager(self, spark: SparkSession, scan: IncrementalScan) -> Paginator:
        """Create a paginator that fetches each page over HTTP and explodes its JSON array into records."""
        start, end = (
            F.date_format(bound, "yyyy-MM-dd'T'HH:mm:ss")
            for bound in ("chunk_start", "chunk_end")
        )
        parameters = {
            "$where": F.format_string(
                f"{scan.column} > '%s' AND {scan.column} <= '%s'", start, end
            ),
            # The service's row ID is only a tiebreaker. Sorting by it first would bypass the time index.
            "$order": F.lit(f"{scan.column},:id"),
            "$limit": F.lit(scan.page_size),
            "$offset": F.col("page_no").cast("bigint") * scan.page_size,
        }
        # System columns, such as the modification timestamp, are returned only when explicitly selected.
        if scan.fields or scan.column not in SERVICE_FIELDS:
            parameters["$select"] = F.lit(
                ",".join(dict.fromkeys((*(scan.fields or "*"), scan.column)))
            )

        def send(requests: DataFrame) -> DataFrame:
            responses = self.client.fetch(
                requests,
                build_url(self.url, parameters),
                (HTTP_OK, *TRANSIENT_STATUSES),
            )
            is_ok = F.col("http_status") == HTTP_OK
            parsed = responses.withColumn("records", F.when(is_ok, split_array("body")))
            # Treat a truncated body as a connection error so it is not mistaken for the last page.
            status = F.when(~is_ok | F.col("records").isNotNull(), F.col("http_status"))
            records = parsed.select(
                *requests.columns,
                status.alias("http_status"),
                F.posexplode_outer("records").alias("position", "line"),
            )
            raw_timestamp = F.regexp_replace(
                F.get_json_object("line", f"$['{scan.column}']"), "Z$", ""
            )
            with_cursor = records.withColumns(
                {"row_id": F.lit(None).cast("bigint"), "cursor_time": raw_timestamp}
            )
            return with_cursor.withColumn("cursor_time", parse_timestamp("cursor_time"))

        return Paginator(
            scan.chunks(spark).withColumn("expected_records", F.lit(0)), send
        )


@dataclass(frozen=True)
class ExportedTicketService:
    """An export of the service: its 44 fields plus ``row_id``, ``published_at`` and ``modified_at``."""

    records: DataFrame

    def matching(self, scan: IncrementalScan) -> DataFrame:
        """Return the records matching the scan, with their ``cursor_time`` and ``chunk_start``."""
        after, until = (
            timestamp_literal(bound.replace(microsecond=0))
            for bound in (scan.after, scan.until)
        )
        if scan.column in SERVICE_FIELDS:
            # Service fields are strings. Filtering on them before parsing lets Parquet skip row groups.
            in_date_range = F.col(scan.column).between(
                str(scan.after.date()), str(scan.until.date() + timedelta(days=1))
            )
            published = self.records.filter(
                in_date_range & (F.col("published_at") <= timestamp_literal(scan.clock))
            )
            with_cursor = published.withColumn(
                "cursor_time", parse_timestamp(scan.column)
            )
        else:
            # Publication can lag far behind creation, but a modification timestamp implies the record is published.
            with_cursor = self.records.withColumn("cursor_time", F.col(scan.column))
        cursor_time = F.col("cursor_time")
        chunk_start = F.greatest(after, chunk_day(cursor_time).cast("timestamp"))
        in_range = with_cursor.filter((cursor_time > after) & (cursor_time <= until))
        return scan.in_wanted_chunks(in_range.withColumn("chunk_start", chunk_start))

    def pager(self, spark: SparkSession, scan: IncrementalScan) -> Paginator:
        """Create a paginator that splits each chunk into pages and serves requests by joining to them.

        Records are counted per chunk first (one row per day), so all pages can be requested at once.
        Record fields are shuffled only once, by page, and no window partition is larger than one page.
        """
        records = self.matching(scan)
        counts = (
            records.groupBy("chunk_start")
            .agg(F.count("*").alias("expected_records"))
            .toArrow()
        )
        chunks = (
            scan.chunks(spark)
            .join(F.broadcast(spark.createDataFrame(counts)), "chunk_start", "left")
            .fillna(0)
        )
        multi_page_chunks = [
            row["chunk_start"]
            for row in counts.to_pylist()
            if row["expected_records"] > scan.page_size
        ]

        fields = ", ".join(
            dict.fromkeys((*(scan.fields or SERVICE_FIELDS), scan.column))
        )
        options = {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }
        page_window = Window.partitionBy("chunk_start", "page_no").orderBy(
            *_SERVICE_SORT_KEYS
        )
        pages = _with_page_numbers(records, multi_page_chunks, scan.page_size).select(
            "chunk_start",
            "page_no",
            (F.row_number().over(page_window) - 1).alias("position"),
            F.lit(HTTP_OK).alias("http_status"),
            "row_id",
            "cursor_time",
            F.to_json(F.expr(f"struct({fields})"), options).alias("line"),
        )

        def send(requests: DataFrame) -> DataFrame:
            # Spark estimates every string at 20 bytes, so without the hint it would broadcast all pages via the driver.
            return pages.join(F.broadcast(requests), ["chunk_start", "page_no"])

        return Paginator(chunks, send, reliable=True)


def _with_page_numbers(
    records: DataFrame, multi_page_chunks: list[datetime], page_size: int
) -> DataFrame:
    """Add ``page_no`` by counting the page breaks at or before each record. Breaks use only the sort keys."""
    if not multi_page_chunks:
        return records.withColumn("page_no", F.lit(0))
    keys = records.filter(F.col("chunk_start").isin(multi_page_chunks)).select(
        "chunk_start", *_SERVICE_SORT_KEYS
    )
    numbered = add_row_number(keys, ["chunk_start"], _SERVICE_SORT_KEYS, "offset")
    sort_key = F.struct(*_SERVICE_SORT_KEYS)
    page_starts = numbered.filter(f"offset > 0 AND offset % {page_size} = 0").groupBy(
        "chunk_start"
    )
    page_breaks = materialize(
        page_starts.agg(F.sort_array(F.collect_list(sort_key)).alias("breaks")),
        "page_breaks",
    )
    with_breaks = join_lookup(records, page_breaks, ["chunk_start"], spread_by="row_id")
    return with_breaks.withColumn("page_no", _count_at_most(F.col("breaks"), sort_key))


def _count_at_most(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``limit``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= limit, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(24))]), F.lit(0), advance
    )
