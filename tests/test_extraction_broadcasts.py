"""Tests that extraction never broadcasts records, since broadcasts go through the driver. All records are synthetic."""

import io
import re
from contextlib import redirect_stdout
from datetime import timedelta

import pytest

from tests.support import at
from tests.test_extraction import (
    CLOCK,
    START,
    FlakyTicketService,
    landed_keys,
    make_ticket_service,
)
from ticketmill.dataset import load_weather_archive
from ticketmill.plans import weather
from ticketmill.plans.extract import ExtractOptions, extract
from ticketmill.plans.repair import repair_gaps
from ticketmill.plans.weekly import JobSettings, WeeklyJob
from ticketmill.sources import paging, retry
from ticketmill.sources.tickets import IncrementalScan
from ticketmill.sources.weather import CITY_SITE

CREATED_TIMES = ["2026-01-01T10:00:00", "2026-01-02T10:00:00", "2026-01-04T10:00:00"]
LATER = at("2026-06-01")


@pytest.fixture
def export(spark, tmp_path):
    """Return a Parquet-backed ticket service so that Spark can estimate its size."""
    service = make_ticket_service(spark, *CREATED_TIMES)
    service.records.coalesce(1).write.parquet(f"{tmp_path}/export")
    return type(service)(spark.read.parquet(f"{tmp_path}/export"))


@pytest.fixture
def broadcast(monkeypatch):
    """Capture the names of columns broadcast when writing landing files, responses and daily weather."""
    broadcast_columns = set()

    def capture_broadcasts(write):
        def wrapper(df, *args, **kwargs):
            df.collect()
            with redirect_stdout(io.StringIO()) as plan:
                df.explain("formatted")
            for columns in re.findall(
                r"\) BroadcastExchange\nInput .*", plan.getvalue()
            ):
                broadcast_columns.update(re.findall(r"(\w+)#", columns))
            return write(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(paging, "write_files", capture_broadcasts(paging.write_files))
    monkeypatch.setattr(
        retry, "materialize_measured", capture_broadcasts(retry.materialize_measured)
    )
    monkeypatch.setattr(
        weather,
        "materialize_measured",
        capture_broadcasts(weather.materialize_measured),
    )
    return broadcast_columns


def test_backfill_broadcasts_requests_but_not_records(export, landing, broadcast):
    extract(export, landing, START, LATER)
    assert landed_keys(landing) == ["0", "1", "2"]
    assert "chunk_start" in broadcast and "line" not in broadcast


def test_repair_does_not_broadcast_records_or_keys(spark, export, landing, broadcast):
    extract(make_ticket_service(spark, CREATED_TIMES[0]), landing, START, CLOCK)
    broadcast.clear()
    scan = IncrementalScan(START, LATER, LATER)
    repair_gaps(export, landing, scan, expected=export.matching(scan))
    assert landed_keys(landing) == ["0", "1", "2"]
    assert "chunk_start" in broadcast and not broadcast & {"line", "ticket_key"}


def test_resumed_run_does_not_broadcast_records(export, landing, broadcast):
    extract(export, landing, START, CLOCK, stop_at=at("2026-01-02"))
    broadcast.clear()
    assert extract(export, landing, START, LATER).record_count == 2
    assert "chunk_start" in broadcast and "line" not in broadcast


def test_failed_run_stores_responses_without_broadcasting_them(
    export, landing, broadcast
):
    with pytest.raises(retry.ServiceError, match="403"):
        extract(
            FlakyTicketService(export, [403], day=at("2026-01-03")),
            landing,
            START,
            LATER,
        )
    assert landed_keys(landing) == ["0", "1"]
    assert "chunk_start" in broadcast and "line" not in broadcast


def test_weekly_job_extracts_without_broadcasting_records(
    spark, export, landing, broadcast, tmp_path
):
    settings = JobSettings(
        "unused", f"{tmp_path}/tables", landing.folder.path, START, LATER
    )
    WeeklyJob(spark, settings, export, weather_archive=None).run(["extract"])
    assert landed_keys(landing) == ["0", "1", "2"]
    assert "chunk_start" in broadcast and "line" not in broadcast


def test_run_with_modified_at_cursor_does_not_broadcast_records(
    export, landing, broadcast
):
    options = ExtractOptions(cursor_column="modified_at", lookback=timedelta(hours=72))
    assert extract(export, landing, at("2025-12-31"), LATER, options).record_count == 3
    assert "chunk_start" in broadcast and "line" not in broadcast


def test_weather_refresh_does_not_broadcast_response_bodies(
    spark, warehouse, broadcast, tmp_path
):
    request = (1, LATER, *CITY_SITE, START.date(), LATER.date())
    fields = [
        "request_id",
        "requested_at",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
    ]
    spark.createDataFrame([request], fields).coalesce(1).write.parquet(
        f"{tmp_path}/weather_requests.parquet"
    )
    body = '{"daily": {"time": ["2026-01-02"], "temperature_2m_mean": [1.5]}}'
    responses_df = spark.createDataFrame(
        [(1, 1, 200, body)], ["request_id", "attempt", "http_status", "body"]
    )
    responses_df.coalesce(1).write.parquet(f"{tmp_path}/weather_replies.parquet")

    weather_df = weather.refresh_weather(
        warehouse, load_weather_archive(spark, str(tmp_path)), START.date(), LATER
    ).read()
    assert [
        (str(row.date), row.temperature_2m_mean) for row in weather_df.collect()
    ] == [("2026-01-02", 1.5)]
    assert "body" not in broadcast
