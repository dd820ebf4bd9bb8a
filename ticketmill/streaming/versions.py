"""Streaming jobs that maintain tables from ticket versions.

Versions must be processed however late they arrive, so there is no watermark and state is never evicted.
Per-ticket state is therefore stored in a table sharded by ticket ID rather than in executor memory, and
each batch rewrites only the shards with changed tickets. Every step derives its result from stored rows
instead of incrementing a running total, which makes batch processing idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import is_open
from ticketmill.functions.times import month_start
from ticketmill.operators.cleaning import (
    ALL_CONTENT_COLUMNS,
    TEXT_HASH,
    TIE_BREAKERS,
    add_duration_columns,
    clean_versions,
    latest_first_order,
    clean_versions_with_tie_breakers,
)
from ticketmill.operators.joins import filter_by_keys
from ticketmill.operators.metrics import AGENCY_TYPE_KEYS, channel_trends
from ticketmill.schema import TICKET_KEY, TICKET_TIME_COLUMNS
from ticketmill.sources.landing import parse_raw_rows, add_lineage_columns
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.shards import (
    SHARD_COLUMN,
    ShardingScheme,
    upsert_latest_versions,
)
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.runner import run_foreach_batch

log = logging.getLogger(__name__)

LIVE_SILVER = "silver_complaints_live"
LANDED_SILVER = "silver_complaints_landed"
LIVE_CHANNEL_TRENDS = "gold_channel_trends_live"
OPEN_BACKLOG = "open_backlog"
TICKET_CHANGES = "ticket_changes"

METADATA_COLUMNS = (*TIE_BREAKERS, TEXT_HASH, SHARD_COLUMN)


def live_silver(warehouse: Warehouse) -> Table:
    """Return the table of each ticket's latest version, with the silver columns and :data:`METADATA_COLUMNS`."""
    return warehouse.table(LIVE_SILVER, partition_by=SHARD_COLUMN)


def maintain_silver(
    warehouse: Warehouse, bronze: DataFrame, sharding: ShardingScheme = ShardingScheme()
) -> Table:
    """Upsert the latest ticket versions from a bronze stream into the live silver table."""
    silver_table = live_silver(warehouse)

    def upsert_batch(batch_df: DataFrame, shards: Collection[int]) -> None:
        upsert_latest_versions(
            silver_table, batch_df, shards, latest_first_order(ALL_CONTENT_COLUMNS)
        )

    versions_df = add_duration_columns(clean_versions_with_tie_breakers(bronze))
    run_foreach_sharded_batch(
        versions_df, upsert_batch, warehouse.checkpoint(LIVE_SILVER), sharding
    )
    silver_table.create(sharding.assign(versions_df).schema)
    return silver_table


def maintain_channel_trends(
    warehouse: Warehouse,
    lines_df: DataFrame,
    sharding: ShardingScheme = ShardingScheme(),
) -> Table:
    """Maintain a ticket table and its counts per channel and month from a stream of landing file lines.

    Ingestion time depends on how files are batched, so it is excluded from the version ordering. Counts
    are recomputed per shard and then summed, so they stay correct when a ticket is revised.
    """
    silver_table = warehouse.table(LANDED_SILVER, partition_by=SHARD_COLUMN)
    shard_counts_table = warehouse.table(
        f"{LIVE_CHANNEL_TRENDS}_by_shard", partition_by=SHARD_COLUMN
    )
    trends_table = warehouse.table(LIVE_CHANNEL_TRENDS)
    order_by = list(
        map(
            F.desc_nulls_last,
            ("last_updated_at", "_raw_source_file", "created_at", "intake_channel"),
        )
    )

    def update_trends(batch_df: DataFrame, shards: Collection[int]) -> None:
        upsert_latest_versions(silver_table, batch_df, shards, order_by)
        tickets_df = silver_table.read_partitions(shards).withColumn(
            "month", month_start("created_at")
        )
        shard_counts_table.overwrite_partitions(
            shards, tickets_df.groupBy(SHARD_COLUMN, "intake_channel", "month").count()
        )
        totals_df = (
            shard_counts_table.read()
            .groupBy("intake_channel", "month")
            .agg(F.sum("count").alias("complaint_count"))
        )
        trends_table.overwrite(totals_df)

    versions_df = add_duration_columns(
        clean_versions_with_tie_breakers(add_lineage_columns(parse_raw_rows(lines_df)))
    )
    run_foreach_sharded_batch(
        versions_df, update_trends, warehouse.checkpoint(LIVE_CHANNEL_TRENDS), sharding
    )
    trends_table.create(channel_trends(versions_df).schema)
    return trends_table


def maintain_open_backlog(
    warehouse: Warehouse, bronze: DataFrame, sharding: ShardingScheme = ShardingScheme()
) -> Table:
    """Maintain the count and earliest creation time of open tickets per agency and type.

    A minimum cannot be updated by subtraction when the oldest ticket closes, so aggregates are
    recomputed for the affected shards and then combined with those of the other shards.
    """
    state_table = warehouse.table(f"{OPEN_BACKLOG}_tickets", partition_by=SHARD_COLUMN)
    shard_stats_table = warehouse.table(
        f"{OPEN_BACKLOG}_by_shard", partition_by=SHARD_COLUMN
    )
    backlog_table = warehouse.table(OPEN_BACKLOG)

    def update_backlog(batch_df: DataFrame, shards: Collection[int]) -> None:
        upsert_latest_versions(state_table, batch_df, shards, latest_first_order())
        grouped_open_tickets = (
            state_table.read_partitions(shards)
            .filter(is_open())
            .groupBy(SHARD_COLUMN, *AGENCY_TYPE_KEYS)
        )
        shard_stats_df = grouped_open_tickets.agg(
            F.count("*").alias("count"), F.min("created_at").alias("oldest")
        )
        shard_stats_table.overwrite_partitions(shards, shard_stats_df)
        grouped_stats = shard_stats_table.read().groupBy(*AGENCY_TYPE_KEYS)
        backlog_table.overwrite(
            grouped_stats.agg(
                F.sum("count").alias("open_count"),
                F.min("oldest").alias("oldest_created_at"),
            )
        )

    versions_df = clean_versions_with_tie_breakers(bronze).select(
        TICKET_KEY,
        *AGENCY_TYPE_KEYS,
        *TICKET_TIME_COLUMNS,
        "_ingested_at",
        *TIE_BREAKERS,
    )
    run_foreach_sharded_batch(
        versions_df, update_backlog, warehouse.checkpoint(OPEN_BACKLOG), sharding
    )
    return backlog_table


def log_changes(
    warehouse: Warehouse, bronze: DataFrame, sharding: ShardingScheme = ShardingScheme()
) -> AppendOnlyTable:
    """Append each distinct (ID, update time, close time, status) in a bronze stream to a change log once.

    The log itself serves as the deduplication state. Unlike a streaming ``dropDuplicates``, this
    removes duplicates before the shuffle, so a heavily duplicated row does not skew a single task.
    """
    versions_df = clean_versions(bronze).select(
        TICKET_KEY, "last_updated_at", "closed_at", "status"
    )
    change_log = warehouse.log(
        TICKET_CHANGES, sharding.assign(versions_df).schema, partition_by=SHARD_COLUMN
    )
    change_log.create()

    def append_new_changes(batch_df: DataFrame, shards: Collection[int]) -> None:
        change_log.append(
            filter_by_keys(
                batch_df.distinct(), change_log.read_partitions(shards), "left_anti"
            )
        )

    run_foreach_sharded_batch(
        versions_df, append_new_changes, warehouse.checkpoint(TICKET_CHANGES), sharding
    )
    return change_log


def run_foreach_sharded_batch(
    versions_df: DataFrame,
    process_batch: Callable[[DataFrame, Collection[int]], None],
    checkpoint: str,
    sharding: ShardingScheme,
) -> None:
    """Call ``process_batch`` with each micro-batch and its shards. Skip rows with a null ID and log their count."""

    def process_valid_rows(batch_df: DataFrame, batch_id: int) -> None:
        rows_per_shard = dict(batch_df.groupBy(SHARD_COLUMN).count().collect())
        skipped_count = rows_per_shard.pop(None, 0)
        level = logging.WARNING if skipped_count else logging.INFO
        log.log(
            level,
            "batch %d: %d versions, %d rows skipped",
            batch_id,
            sum(rows_per_shard.values()),
            skipped_count,
        )
        process_batch(batch_df.dropna(subset=TICKET_KEY), set(rows_per_shard))

    run_foreach_batch(sharding.assign(versions_df), process_valid_rows, checkpoint)
