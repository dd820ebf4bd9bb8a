"""Source queries over a data directory's exports of the ticket service, weather archive and landing zone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import (
    BACKFILL_SCAN,
    load_table,
    load_weather_archive,
    load_ticket_service,
)
from ticketmill.quality.gates import report_rejects
from ticketmill.sources import weather
from ticketmill.sources.chunks import split_runs_into_chunks
from ticketmill.sources.landing import LandingZone, parse_raw_rows
from ticketmill.sources.paging import read_pages
from ticketmill.sources.progress import (
    chunk_progress,
    profile_publication_delays,
    compute_high_water_marks,
    summarize_runs,
)
from ticketmill.sources.restore import restore_files
from ticketmill.storage.warehouse import Warehouse


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-water mark after each landing day from the landed lines, so a lost cursor can be restored."""
    return compute_high_water_marks(load_table(spark, data_dir, "landing_lines"))


def day_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each extraction run's time range into contiguous daily chunks."""
    chunks = split_runs_into_chunks(load_table(spark, data_dir, "extract_runs"))
    return chunks.select("run_id", "chunk_no", "chunk_start", "chunk_end")


def paged_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the backfill window exactly once, with its chunk, offset and page number."""
    result = read_pages(
        spark,
        load_ticket_service(spark, data_dir),
        replace(BACKFILL_SCAN, fields=("unique_key",)),
    )
    return result.or_raise().records.select(
        "row_id",
        F.from_json("line", "unique_key string")["unique_key"].alias("unique_key"),
        F.col("cursor_time").alias("created_at"),
        "chunk_start",
        "row_offset",
        "page_no",
    )


def extract_chunk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill's record count, page count, running total and cursor after each daily chunk."""
    return chunk_progress(load_ticket_service(spark, data_dir), BACKFILL_SCAN)


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records fetched by each extraction run and its final cursor."""
    return summarize_runs(
        load_table(spark, data_dir, "extract_runs"),
        load_ticket_service(spark, data_dir),
    )


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between record creation and publication by month, for sizing the lookback window."""
    return profile_publication_delays(
        load_ticket_service(spark, data_dir), BACKFILL_SCAN
    )


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing zone and read its gzipped files in one batch, using the all-string schema."""
    landing = LandingZone.scratch(spark)
    restore_files(load_table(spark, data_dir, "landing_lines"), landing)
    return parse_raw_rows(landing.lines())


def weather_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all weather responses to one row per reading. Rejected responses are stored and logged."""
    responses = load_table(spark, data_dir, "weather_replies")
    report_rejects(
        weather.rejected_replies(responses),
        Warehouse.scratch(spark, "weather").table("rejected_replies"),
    )
    return weather.explode_payloads(responses)


def weather_site_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily temperatures for each weather request. Failed requests are stored and logged."""
    archive = load_weather_archive(spark, data_dir)
    failures = weather.failed_requests(archive.requests, archive.replies)
    report_rejects(
        failures, Warehouse.scratch(spark, "weather").table("failed_requests")
    )
    return weather.build_daily_site_weather(archive.requests, archive.replies).drop(
        "requested_at"
    )
