"""Queries that run each job on a data directory against a fresh warehouse and read back its output."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import (
    BACKFILL_SCAN,
    BACKFILL_START,
    REPORT_AS_OF,
    load_bronze,
    load_table,
    load_tickets,
    load_weather,
    load_weather_archive,
    load_ticket_service,
)
from ticketmill.functions.times import timestamp_literal, parse_timestamp
from ticketmill.operators import metrics
from ticketmill.operators.cleaning import (
    add_duration_columns,
    select_audit_columns,
    silver_rows,
)
from ticketmill.plans import gold, housekeeping
from ticketmill.plans.bronze import bronze_table, ingest_bronze
from ticketmill.plans.extract import ExtractOptions, extract
from ticketmill.plans.incremental import apply_increment
from ticketmill.plans.repair import repair_gaps
from ticketmill.plans.silver import SILVER, publish_by_month, refresh_silver
from ticketmill.plans.weather import (
    WEATHER,
    WeatherUnavailableError,
    refresh_weather,
    diff_weather,
)
from ticketmill.plans.weekly import JobSettings, WeeklyJob
from ticketmill.quality.gates import QualityGateError, audit_log, validate_and_audit
from ticketmill.schema import TICKET_KEY
from ticketmill.sources.cursor import Cursor
from ticketmill.sources.landing import LandingZone, ingest_date, parse_landed_records
from ticketmill.sources.restore import restore_files
from ticketmill.storage.scratch import materialize, make_scratch_path, make_unique_name
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT_RUNS = (datetime(2026, 4, 1), datetime(2026, 8, 1), REPORT_AS_OF)
MIDYEAR = datetime(2026, 6, 1)
INCREMENT_START = datetime(2026, 10, 1)
LAST_LOAD_START = datetime(2026, 11, 16)
RETENTION_HORIZON = datetime(2026, 9, 1)
BAD_LOAD_RANGE = (datetime(2026, 11, 9), datetime(2026, 11, 23))

# (run time, stop point) for each of three runs. Only the first run is interrupted.
RESUMED_RUNS = (
    (datetime(2026, 6, 1, 8, 0), datetime(2026, 3, 1)),
    (datetime(2026, 6, 1, 8, 30), None),
    (REPORT_AS_OF, None),
)


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly job on an empty warehouse and return the counts for each table."""
    base_dir = make_scratch_path(spark, "weekly")
    settings = JobSettings(
        make_unique_name("weekly"),
        f"{base_dir}/tables",
        f"{base_dir}/landing",
        BACKFILL_START,
        REPORT_AS_OF,
    )
    job = WeeklyJob(
        spark,
        settings,
        load_ticket_service(spark, data_dir),
        load_weather_archive(spark, data_dir),
    )
    with _log_publish_errors():
        job.run()
    return job.table_counts()


def extract_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a landing zone from the ticket service and return the landed records with the saved cursor."""
    landing = LandingZone.scratch(spark)
    summary = extract(
        load_ticket_service(spark, data_dir), landing, BACKFILL_START, REPORT_AS_OF
    )
    detail_cols = (
        "created_date",
        "closed_date",
        "complaint_type",
        "resolution_description",
    )
    return parse_landed_records(landing.lines(), ["unique_key", *detail_cols]).select(
        "unique_key",
        ingest_date(),
        *detail_cols,
        timestamp_literal(summary.new_cursor).alias("new_cursor"),
    )


def extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill, resume it, then run the next increment. Return the records landed by each run."""
    service = load_ticket_service(spark, data_dir)
    landing = LandingZone.scratch(spark)
    landed_dfs = []
    for run_no, (run_at, stop_at) in enumerate(RESUMED_RUNS, start=1):
        extract(service, landing, BACKFILL_START, run_at, stop_at=stop_at)
        landed_dfs.append(
            landing.lines(landing.run_files(run_at)).withColumn("run_no", F.lit(run_no))
        )
    return parse_landed_records(
        reduce(DataFrame.union, landed_dfs), ["unique_key", "created_date"]
    ).select(
        "run_no",
        "unique_key",
        ingest_date(),
        parse_timestamp("created_date").alias("created_at"),
    )


def extract_changes_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract by modification time since midyear and flag records that a creation-time cursor would miss."""
    landing = LandingZone.scratch(spark)
    options = ExtractOptions(cursor_column="modified_at", lookback=timedelta(hours=72))
    Cursor(landing, BACKFILL_START, options.cursor_column).advance(MIDYEAR)
    summary = extract(
        load_ticket_service(spark, data_dir),
        landing,
        BACKFILL_START,
        REPORT_AS_OF,
        options,
    )
    string_cols = ("unique_key", "created_date", "closed_date")
    return parse_landed_records(landing.lines(), [*string_cols, "modified_at"]).select(
        *string_cols,
        parse_timestamp("modified_at").alias("modified_at"),
        F.coalesce(
            parse_timestamp("created_date") <= timestamp_literal(MIDYEAR), F.lit(True)
        ).alias("behind_cursor"),
        timestamp_literal(summary.new_cursor).alias("new_cursor"),
    )


def extract_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return tickets missing from the landing zone, refetching only the affected days."""
    service = load_ticket_service(spark, data_dir)
    landing = LandingZone.scratch(spark)
    restore_files(load_table(spark, data_dir, "landing_lines"), landing)
    first_page = landing.next_page(BACKFILL_SCAN.clock)
    repair_gaps(
        service, landing, BACKFILL_SCAN, expected=service.matching(BACKFILL_SCAN)
    )
    added_df = parse_landed_records(
        landing.lines(landing.run_files(BACKFILL_SCAN.clock, first_page)),
        ["unique_key", "created_date"],
    )
    return added_df.select(
        "unique_key", parse_timestamp("created_date").alias("created_at")
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze ingestion three times: on the older landing files, on the newer ones, and with no new files."""
    warehouse = Warehouse.scratch(spark, "bronze")
    landing = LandingZone.scratch(spark)
    lines_df = load_table(spark, data_dir, "landing_lines")
    is_older = F.col("file_path") < f"ingest_date={MIDYEAR.date()}"
    for batch_df in (lines_df.filter(is_older), lines_df.filter(~is_older)):
        restore_files(batch_df, landing)
        ingest_bronze(warehouse, landing)
    ingest_bronze(warehouse, landing)
    return bronze_table(warehouse).read()


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded versions loaded before September, reclaim storage, and return bronze and archive rows."""
    warehouse = Warehouse.scratch(spark, "bronze")
    bronze = housekeeping.upsert_loads(warehouse, load_bronze(spark, data_dir))
    housekeeping.archive_superseded(warehouse, RETENTION_HORIZON)
    warehouse.expire_superseded()

    output_cols = "unique_key closed_date resolution_action_updated_date resolution_description _ingested_at _source_file"
    tables = {
        "bronze": bronze,
        "archive": housekeeping.get_moved_rows_table(warehouse, housekeeping.ARCHIVE),
    }
    table_dfs = (
        table.read().select(F.lit(name).alias("stored_in"), *output_cols.split())
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, table_dfs)


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two weeks of loads from bronze and silver and return the outcome for each ticket."""
    warehouse = Warehouse.scratch(spark, "rollback")
    bronze_df = load_bronze(spark, data_dir)
    housekeeping.upsert_loads(warehouse, bronze_df)
    silver_table = warehouse.table(SILVER)
    silver_table.overwrite(silver_rows(bronze_df).dropna(subset=TICKET_KEY))
    before_df = materialize(
        silver_table.read().select(
            TICKET_KEY, F.col("_ingested_at").alias("first_load")
        ),
        "tickets",
    )
    housekeeping.roll_back_loads(warehouse, *BAD_LOAD_RANGE)

    after_df = silver_table.read()
    ingested_at = F.col("_ingested_at")
    outcome = (
        F.when(ingested_at.isNull(), "deleted")
        .when(ingested_at == F.col("first_load"), "kept")
        .otherwise("restored")
    )
    return before_df.join(after_df, TICKET_KEY, "left").select(
        TICKET_KEY, outcome.alias("outcome"), *after_df.columns[1:]
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new silver table from bronze. Return an empty DataFrame if the quality gate fails."""
    bronze_df = load_bronze(spark, data_dir)
    with _log_publish_errors():
        return refresh_silver(
            Warehouse.scratch(spark, "silver"), bronze_df, REPORT_AS_OF
        ).read()
    return silver_rows(bronze_df).filter(F.lit(False))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all of bronze into a copy of the stored tickets, leaving it unchanged if the quality gate fails."""
    warehouse = Warehouse.scratch(spark, "silver")
    silver_table = warehouse.table(SILVER)
    silver_table.overwrite(add_duration_columns(load_tickets(spark, data_dir)))
    with _log_publish_errors():
        refresh_silver(warehouse, load_bronze(spark, data_dir), REPORT_AS_OF)
    return silver_table.read()


def quality_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver quality checks on the data ingested as of each of three dates and return the audit log."""
    warehouse = Warehouse.scratch(spark, "audit")
    bronze_df = load_bronze(spark, data_dir)
    audit_log(warehouse).create()
    for run_at in AUDIT_RUNS:
        with _log_publish_errors():
            validate_and_audit(
                warehouse,
                select_audit_columns(
                    bronze_df.filter(F.col("_ingested_at") <= timestamp_literal(run_at))
                ),
                run_at,
            )
    return audit_log(warehouse).read()


def silver_partitioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tickets in two loads, partitioned by creation month, and summarize each partition."""
    warehouse = Warehouse.scratch(spark, "silver")
    tickets_df = load_tickets(spark, data_dir)
    in_last_load = F.col("created_at") >= timestamp_literal(LAST_LOAD_START)
    publish_by_month(
        warehouse, tickets_df.filter(F.col("created_at").isNull() | ~in_last_load)
    )
    table = publish_by_month(warehouse, tickets_df.filter(in_last_load))
    return (
        table.read()
        .groupBy("created_month")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count("closed_at").alias("closed_count"),
            F.min("complaint_id").alias("min_id"),
            F.max("complaint_id").alias("max_id"),
            F.max("_ingested_at").alias("latest_ingested_at"),
        )
    )


def gold_agency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly resolution times and the open backlog per agency and complaint type."""
    metrics_df = metrics.agency_performance(load_tickets(spark, data_dir), REPORT_AS_OF)
    return gold.AGENCY_PERFORMANCE.publish(
        Warehouse.scratch(spark, "gold"), metrics_df
    ).read()


def gold_borough_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish resolution times and the open backlog per borough and complaint type."""
    metrics_df = metrics.borough_metrics(load_tickets(spark, data_dir), REPORT_AS_OF)
    return gold.BOROUGH_METRICS.publish(
        Warehouse.scratch(spark, "gold"), metrics_df
    ).read()


def gold_channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ticket volume per intake channel and creation month."""
    metrics_df = metrics.channel_trends(load_tickets(spark, data_dir))
    return gold.CHANNEL_TRENDS.publish(
        Warehouse.scratch(spark, "gold"), metrics_df
    ).read()


def weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the weather table with the latest valid response, or leave it unchanged if none exists."""
    return _refresh_weather_copy(Warehouse.scratch(spark, "weather"), data_dir)


def weather_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the weather table and return the added, dropped and revised days."""
    return diff_weather(load_weather(spark, data_dir), weather_refresh(spark, data_dir))


def gold_weather_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the weather table, then publish daily weather with heating complaint counts."""
    warehouse = Warehouse.scratch(spark, "gold")
    metrics_df = metrics.weather_daily_volume(
        load_tickets(spark, data_dir), _refresh_weather_copy(warehouse, data_dir)
    )
    return gold.WEATHER_DATE.publish(warehouse, metrics_df).read()


def gold_upsert_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert agency metrics for loads before midyear, then for all loads. ``publish_no`` marks a row's last write."""
    tickets_df = load_tickets(spark, data_dir)
    table = Warehouse.scratch(spark, "gold").table(gold.AGENCY_PERFORMANCE.name)
    for publish_no, snapshot_df in enumerate(
        (
            tickets_df.filter(F.col("_ingested_at") < timestamp_literal(MIDYEAR)),
            tickets_df,
        ),
        start=1,
    ):
        metrics_df = metrics.agency_performance(snapshot_df, REPORT_AS_OF).drop(
            "p90_response_hours"
        )
        table.upsert(
            metrics_df.withColumn("publish_no", F.lit(publish_no)),
            gold.AGENCY_PERFORMANCE.keys,
        )
    return table.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agency table from the earlier loads, then merge the later loads as a single increment."""
    warehouse = Warehouse.scratch(spark, "gold")
    bronze_df = load_bronze(spark, data_dir)
    is_earlier = F.col("_ingested_at") < timestamp_literal(INCREMENT_START)
    apply_increment(warehouse, bronze_df.filter(is_earlier), REPORT_AS_OF)
    return (
        apply_increment(warehouse, bronze_df.filter(~is_earlier), REPORT_AS_OF)
        .read()
        .drop("p90_response_hours")
    )


def gold_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four gold tables, rewrite each once, and read their descriptions from the catalog."""
    warehouse = Warehouse.scratch(spark, "gold")
    gold_tables = _build_gold_tables(spark, data_dir)
    for table, metrics_df in gold_tables:
        published_df = table.publish(warehouse, metrics_df).read()
        table.publish(warehouse, published_df, drop_stale=True)
    return gold.build_data_dictionary(
        warehouse, [table.name for table, _ in gold_tables]
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four gold tables and reconcile their per-key counts against the ticket table."""
    warehouse = Warehouse.scratch(spark, "gold")
    for table, metrics_df in _build_gold_tables(spark, data_dir):
        table.publish(warehouse, metrics_df)
    return gold.reconcile_gold(warehouse, load_tickets(spark, data_dir))


def _build_gold_tables(
    spark: SparkSession, data_dir: str
) -> list[tuple[gold.GoldTable, DataFrame]]:
    tickets_df = load_tickets(spark, data_dir)
    return [
        (gold.AGENCY_PERFORMANCE, metrics.agency_performance(tickets_df, REPORT_AS_OF)),
        (gold.BOROUGH_METRICS, metrics.borough_metrics(tickets_df, REPORT_AS_OF)),
        (gold.CHANNEL_TRENDS, metrics.channel_trends(tickets_df)),
        (
            gold.WEATHER_DATE,
            metrics.weather_daily_volume(tickets_df, load_weather(spark, data_dir)),
        ),
    ]


def _refresh_weather_copy(warehouse: Warehouse, data_dir: str) -> DataFrame:
    weather_table = warehouse.table(WEATHER)
    weather_table.overwrite(load_weather(warehouse.spark, data_dir))
    with _log_publish_errors():
        refresh_weather(
            warehouse,
            load_weather_archive(warehouse.spark, data_dir),
            BACKFILL_START.date(),
            REPORT_AS_OF,
        )
    return weather_table.read()


@contextmanager
def _log_publish_errors() -> Iterator[None]:
    """Log and suppress errors that block publishing, so the query can still return the resulting table state."""
    try:
        yield
    except (QualityGateError, WeatherUnavailableError) as exc:
        log.error("the job stopped: %s", exc)
