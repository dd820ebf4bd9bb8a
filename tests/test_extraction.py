"""Tests for pagination, retries, landing files and the cursor. The services and their failures are simulated."""

import gzip
import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    PowerCut,
    at,
    inject_failure_once,
    get_physical_plan,
    collect_rows,
    settings,
    table,
)
from ticketmill.plans.extract import ExtractOptions, ExtractSummary, extract
from ticketmill.plans.repair import repair_gaps
from ticketmill.schema import SERVICE_FIELDS
from ticketmill.sources.cursor import Cursor
from ticketmill.sources.landing import parse_landed_records
from ticketmill.sources.paging import FetchResult, read_pages
from ticketmill.sources.progress import build_run_manifest
from ticketmill.sources.retry import RetryPolicy, ServiceError
from ticketmill.sources.tickets import Paginator, IncrementalScan, ExportedTicketService

START = at("2026-01-01")
CLOCK = at("2026-01-05T08:00")
RUN_ID = "20260105T080000Z"


def make_ticket_service(spark, *created_dates):
    point = {"type": "Point", "coordinates": [-74.0, 40.7]}
    defaults = {"published_at": START, "modified_at": START, "location": point}
    rows = [
        defaults | {"row_id": row_id, "unique_key": str(row_id), "created_date": text}
        for row_id, text in enumerate(created_dates)
    ]
    return ExportedTicketService(table(spark, "source_records", rows))


def landed_keys(landing):
    return [
        key
        for (key,) in collect_rows(
            parse_landed_records(landing.lines(), ["unique_key"]), "unique_key"
        )
    ]


@dataclass
class FlakyTicketService:
    """Fake service that provides no record counts and fails requests for ``day`` with ``statuses``, one per attempt."""

    service: ExportedTicketService
    statuses: list
    day: datetime = START
    asked: list = field(default_factory=list)

    def pager(self, spark, scan):
        chunks, fetch_pages, _ = self.service.pager(spark, scan)

        def send(requests):
            self.asked.append(collect_rows(requests, "chunk_start", "page_no"))
            should_fail = (F.col("chunk_start").cast("date") == self.day.date()) & (
                F.col("attempt") <= len(self.statuses)
            )
            status = F.try_element_at(
                F.lit(self.statuses).cast("array<int>"), F.col("attempt")
            )
            failures = requests.filter(should_fail).withColumn("http_status", status)
            return fetch_pages(requests.filter(~should_fail)).unionByName(
                failures, allowMissingColumns=True
            )

        return Paginator(chunks.withColumn("expected_records", F.lit(0)), send)


def test_pages_are_fetched_in_growing_batches_until_partial_or_empty_page(spark):
    service = FlakyTicketService(
        make_ticket_service(
            spark, *["2026-01-01T12:00:00"] * 7, *["2026-01-03T00:00:00"] * 2
        ),
        [],
    )
    records_df = read_pages(
        spark, service, IncrementalScan(START, CLOCK, CLOCK, page_size=2)
    ).records
    assert collect_rows(
        records_df, "row_id", "chunk_start", "row_offset", "page_no"
    ) == [
        *((row_id, START, row_id, row_id // 2) for row_id in range(7)),
        (7, at("2026-01-02"), 0, 0),
        (8, at("2026-01-02"), 1, 0),
    ]
    assert [[page for _, page in batch] for batch in service.asked] == [
        [0] * 5,
        [1, 2, 1, 2],
        [3, 4, 5, 6],
    ]


@pytest.mark.parametrize("page_size", [1, 2, 7, 20, 21])
def test_export_pagination_scans_full_records_once_regardless_of_page_count(
    spark, tmp_path, page_size
):
    make_ticket_service(
        spark, *["2026-01-01T12:00:00"] * 20, "2026-01-03T12:00:00"
    ).records.write.parquet(f"{tmp_path}/export")
    service = ExportedTicketService(spark.read.parquet(f"{tmp_path}/export"))
    with settings(spark, LARGE_DATA_CONF):
        records_df = read_pages(
            spark, service, IncrementalScan(START, CLOCK, CLOCK, page_size=page_size)
        ).records
        expected = [*((n, n, n // page_size) for n in range(20)), (20, 0, 0)]
        assert collect_rows(records_df, "row_id", "row_offset", "page_no") == expected
    assert (
        len(
            re.findall(
                "ReadSchema: .*resolution_description", get_physical_plan(records_df)
            )
        )
        == 1
    )
    assert not any("replies" in file for file in records_df.inputFiles())


@pytest.mark.parametrize("statuses", [[None, 429, 500], [502, 503, 504]])
def test_retries_only_failed_page_with_exponential_backoff(spark, statuses):
    service = FlakyTicketService(
        make_ticket_service(spark, "2026-01-01T12:00:00", "2026-01-04T12:00:00"),
        statuses,
    )
    waits = []
    records_df = read_pages(
        spark,
        service,
        IncrementalScan(START, CLOCK, CLOCK),
        RetryPolicy(sleep=waits.append),
    ).records
    assert collect_rows(records_df, "row_id") == [(0,), (1,)]
    assert waits == [5, 10, 20]
    assert service.asked[1:] == [[(START, 0)]] * 3


@pytest.mark.parametrize(
    ("statuses", "message", "expected_waits"),
    [([503] * 4, "after 4 attempts", [5, 10, 20]), ([403], "403", [])],
)
def test_failed_run_writes_no_files_or_cursor(
    spark, landing, statuses, message, expected_waits
):
    service = FlakyTicketService(
        make_ticket_service(spark, "2026-01-04T12:00:00"), statuses
    )
    waits = []
    with pytest.raises(ServiceError, match=message):
        extract(
            service,
            landing,
            START,
            CLOCK,
            ExtractOptions(retry=RetryPolicy(sleep=waits.append)),
        )
    assert (waits, landing.files(), Cursor(landing, START).saved()) == (
        expected_waits,
        [],
        None,
    )


def test_writes_gzipped_json_lines_with_at_most_one_page_per_file(spark, landing):
    created_dates = [
        "2026-01-01T00:00:00",
        "soon",
        "2026-01-05T08:00:01",
        *["2026-01-02T10:00:00"] * 3,
        CLOCK.isoformat(),
    ]
    summary = extract(
        make_ticket_service(spark, *created_dates),
        landing,
        START,
        CLOCK,
        ExtractOptions(page_size=2),
    )
    assert summary == ExtractSummary(
        RUN_ID,
        START,
        CLOCK,
        chunk_count=5,
        record_count=4,
        page_count=3,
        new_cursor=CLOCK,
    )

    root = Path(landing.folder.path.removeprefix("file:"))
    files = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in root.glob("ingest_date=2026-01-05/*.gz")
    ]
    records = [json.loads(line) for lines in files for line in lines]
    assert max(map(len, files)) <= 2
    assert sorted(record["unique_key"] for record in records) == ["3", "4", "5", "6"]
    assert tuple(records[0]) == SERVICE_FIELDS
    assert records[0]["location"] == {"type": "Point", "coordinates": [-74.0, 40.7]}


def test_same_day_runs_preserve_existing_files_and_empty_run_is_noop(spark, landing):
    service = make_ticket_service(spark, "2026-01-02T10:00:00", "2026-01-05T08:10:00")
    for minutes in (0, 30):
        extract(service, landing, START, CLOCK + timedelta(minutes=minutes))
    files = landing.files()
    summary = extract(service, landing, START, CLOCK + timedelta(hours=1))
    assert (summary.record_count, summary.new_cursor) == (0, at("2026-01-05T08:10"))
    assert landing.files() == files
    assert landed_keys(landing) == ["0", "1"]


def test_interrupted_backfill_resumes_from_last_commit(spark, landing, monkeypatch):
    service = make_ticket_service(spark, "2026-01-01T10:00:00", "2026-01-04T10:00:00")
    options = ExtractOptions(days_per_commit=3)
    monkeypatch.setattr(
        FetchResult, "land", inject_failure_once(FetchResult.land, on_call=2)
    )
    with pytest.raises(PowerCut):
        extract(service, landing, START, CLOCK, options)
    assert Cursor(landing, START).saved() == at("2026-01-01T10:00")
    assert extract(service, landing, START, CLOCK, options).record_count == 1
    assert landed_keys(landing) == ["0", "1"]


def test_non_retryable_error_commits_only_preceding_days(spark, landing):
    export = make_ticket_service(
        spark, *(f"2026-01-0{day}T10:00:00" for day in (1, 2, 3, 4))
    )
    with pytest.raises(ServiceError, match="403"):
        extract(
            FlakyTicketService(export, [403], day=at("2026-01-03")),
            landing,
            START,
            CLOCK,
        )
    assert (landed_keys(landing), Cursor(landing, START).saved()) == (
        ["0", "1"],
        at("2026-01-02T10:00"),
    )

    extract(export, landing, START, CLOCK)
    assert landed_keys(landing) == ["0", "1", "2", "3"]
    assert landing.files() == [
        f"ingest_date=2026-01-05/run_{RUN_ID}_page_000{page}.json.gz"
        for page in range(4)
    ]


def test_long_backfill_commits_cursor_incrementally_by_default(
    spark, landing, monkeypatch
):
    service = make_ticket_service(spark, "2026-01-01T10:00:00", "2026-12-01T10:00:00")
    monkeypatch.setattr(
        FetchResult, "land", inject_failure_once(FetchResult.land, on_call=2)
    )
    with pytest.raises(PowerCut):
        extract(service, landing, START, at("2026-12-15"))
    assert Cursor(landing, START).saved() == at("2026-01-01T10:00")


def test_manifest_page_numbers_are_sequential_across_run(spark, landing):
    start = at("2026-01-01T06:00")
    times = [
        at("2026-01-01T09:00"),
        at("2026-01-01T10:00"),
        at("2026-01-02"),
        at("2026-01-04T07:00"),
    ]
    options = ExtractOptions(page_size=2, days_per_commit=2)
    extract(
        make_ticket_service(spark, *map(datetime.isoformat, times)),
        landing,
        start,
        CLOCK,
        options,
    )
    assert collect_rows(
        build_run_manifest(landing, CLOCK, start).drop("file_path")
    ) == [
        (RUN_ID, 0, start, 2, times[0], times[1]),
        (RUN_ID, 1, start, 1, times[2], times[2]),
        (RUN_ID, 2, at("2026-01-04"), 1, times[3], times[3]),
    ]


def test_repair_fetches_only_days_with_gaps_and_writes_only_missing_records(
    spark, landing
):
    on_time = ["2026-01-01T10:00:00", "2026-01-02T10:00:00", "2026-01-04T10:00:00"]
    extract(make_ticket_service(spark, *on_time), landing, START, CLOCK)
    export = make_ticket_service(spark, *on_time, "2026-01-03T00:00:00")
    scan = IncrementalScan(START, CLOCK, CLOCK)
    service = FlakyTicketService(export, [])
    for _ in range(2):
        repair_gaps(service, landing, scan, expected=export.matching(scan))
    assert service.asked == [[(at("2026-01-02"), 0)]]
    assert landed_keys(landing) == ["0", "1", "2", "3"]
    assert Cursor(landing, START).saved() == at("2026-01-04T10:00")


def test_cursor_is_monotonic_and_scoped_to_start_and_column(landing):
    cursor = Cursor(landing, START)
    cursor.advance(at("2026-01-03T00:00:00.250"))
    cursor.advance(at("2026-01-02"))
    assert Cursor(landing, START).position() == at("2026-01-03T00:00:00.250")
    assert Cursor(landing, at("2025-06-01")).position() == at("2025-06-01")
    assert Cursor(landing, START, ":updated_at").position() == START
