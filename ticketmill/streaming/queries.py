"""Run the streaming jobs against the tables in a data directory.

Each table is replayed in several deliveries, with loads out of order. After each delivery the stream
stops, superseded files are expired, and the stream resumes from its checkpoint. The final output table
is returned. Landing files are ingested as is, in the same number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import (
    REPORT_AS_OF,
    load_bronze,
    load_table,
    load_tickets,
    load_weather,
)
from ticketmill.schema import RAW_TICKET_COLUMNS, TICKET_KEY
from ticketmill.sources.landing import LandingZone
from ticketmill.sources.restore import restore_files
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.shards import SHARD_COLUMN, ShardingScheme
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming import arrivals, closures, versions
from ticketmill.streaming.runner import replay

NUM_DELIVERIES = 3


def stream_landing_to_gold(
    spark: SparkSession, data_dir: str, sharding: ShardingScheme = ShardingScheme()
) -> DataFrame:
    """Compute channel trends directly from the landing files, correcting counts as tickets are revised."""
    landing = LandingZone.scratch(spark)
    file_count = restore_files(load_table(spark, data_dir, "landing_lines"), landing)
    lines_df = landing.line_stream(files_per_batch=file_count // NUM_DELIVERIES + 1)
    warehouse = Warehouse.scratch(spark, "stream")
    trends_table = versions.maintain_channel_trends(warehouse, lines_df, sharding)
    warehouse.expire_superseded()
    return trends_table.read()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, sharding: ShardingScheme = ShardingScheme()
) -> DataFrame:
    """Upsert the bronze stream into silver. A late-arriving older version never replaces a newer one."""
    job = partial(versions.maintain_silver, sharding=sharding)
    return _run_replay(_load_raw_versions(spark, data_dir), job).drop(
        *versions.METADATA_COLUMNS
    )


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, sharding: ShardingScheme = ShardingScheme()
) -> DataFrame:
    """Return each distinct ticket change, removing duplicates caused by at-least-once extraction."""
    job = partial(versions.log_changes, sharding=sharding)
    return _run_replay(_load_raw_versions(spark, data_dir), job).drop(SHARD_COLUMN)


def stream_open_backlog(
    spark: SparkSession, data_dir: str, sharding: ShardingScheme = ShardingScheme()
) -> DataFrame:
    """Track the open backlog per agency and type as tickets are opened, closed, reopened and reassigned."""
    job = partial(versions.maintain_open_backlog, sharding=sharding)
    return _run_replay(_load_raw_versions(spark, data_dir), job)


def stream_closure_match(
    spark: SparkSession, data_dir: str, sharding: ShardingScheme = ShardingScheme()
) -> DataFrame:
    """Match each ticket first observed as open to the load that shows it closed within 30 days, if any."""
    job = partial(closures.match_closures, sharding=sharding)
    return _run_replay(_load_raw_versions(spark, data_dir), job).drop(SHARD_COLUMN)


def stream_intake_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new tickets per borough over 24-hour windows that slide every six hours."""
    return _run_replay(_load_filings(spark, data_dir, "borough"), arrivals.count_intake)


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize tickets by address and complaint type, so that one crew is dispatched per session."""
    return _run_replay(
        _load_filings(spark, data_dir, "incident_address"), arrivals.track_sessions
    ).drop(arrivals.END_MONTH)


def stream_freezing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each heating ticket created on a freezing day and not resolved within a day."""
    job = partial(
        arrivals.raise_freezing_alerts,
        weather=load_weather(spark, data_dir),
        as_of=REPORT_AS_OF,
    )
    return _run_replay(
        _load_filings(spark, data_dir, "closed_at", "borough", "incident_address"), job
    )


def _load_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bronze(spark, data_dir).selectExpr(*RAW_TICKET_COLUMNS)


def _load_filings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return load_tickets(spark, data_dir).select(
        TICKET_KEY, "created_at", "complaint_type", "_ingested_at", *extra_columns
    )


def _run_replay(
    source_df: DataFrame, job: Callable[[Warehouse, DataFrame], Table | AppendOnlyTable]
) -> DataFrame:
    warehouse = Warehouse.scratch(source_df.sparkSession, "stream")
    for stream_df in replay(
        source_df, delivery=F.pmod(F.xxhash64("_ingested_at"), F.lit(NUM_DELIVERIES))
    ):
        output_table = job(warehouse, stream_df)
        warehouse.expire_superseded()
    return output_table.read()
