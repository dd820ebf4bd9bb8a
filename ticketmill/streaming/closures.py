"""Match each ticket's first open observation to the subsequent load that shows it closed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import is_open
from ticketmill.operators.cleaning import clean_versions
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.shards import (
    SHARD_COLUMN,
    ShardingScheme,
    upsert_changes,
    read_shards,
)
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.versions import run_foreach_sharded_batch

CLOSURE_MATCHES = "closure_matches"


def match_closures(
    warehouse: Warehouse,
    bronze: DataFrame,
    within: timedelta = timedelta(days=30),
    sharding: ShardingScheme = ShardingScheme(),
) -> Table:
    """Record when each ticket was first observed open and next observed closed, at most ``within`` later.

    A late-arriving load can move the first open observation earlier and change the match. All
    observations are therefore logged, and matches for each micro-batch's tickets are recomputed from the log.
    Only shards with changed matches are rewritten.
    """
    observations = clean_versions(bronze).select(
        TICKET_KEY, F.col("_ingested_at").alias("seen_at"), is_open().alias("is_open")
    )
    observation_log = warehouse.log(
        "ticket_sightings",
        sharding.assign(observations).schema,
        partition_by=SHARD_COLUMN,
    )
    matches_table = warehouse.table(CLOSURE_MATCHES, partition_by=SHARD_COLUMN)

    def update_matches(batch_df: DataFrame, shards: Collection[int]) -> None:
        observation_log.append(batch_df.distinct())
        ticket_keys = batch_df.select(TICKET_KEY).distinct()
        recomputed_df = _matches(
            observation_log.read_partitions(shards).join(ticket_keys, TICKET_KEY),
            within,
        )
        existing_df = read_shards(matches_table, shards, recomputed_df).join(
            ticket_keys, TICKET_KEY, "left_semi"
        )
        upsert_changes(
            matches_table,
            recomputed_df.exceptAll(existing_df.select(*recomputed_df.columns)),
        )

    run_foreach_sharded_batch(
        observations, update_matches, warehouse.checkpoint(CLOSURE_MATCHES), sharding
    )
    return matches_table


def _matches(sightings: DataFrame, within: timedelta) -> DataFrame:
    """Return each ticket's first open observation and next closed one, if any, at most ``within`` later.

    Deduplicating first limits each ticket's window partition to at most two rows per load.
    """
    seen_at = F.col("seen_at")
    seen_open_at = F.col("seen_open_at")
    first_open_at = F.min(F.when(F.col("is_open"), seen_at)).over(
        Window.partitionBy(TICKET_KEY)
    )
    is_closed_in_range = (
        ~F.col("is_open")
        & (seen_at > seen_open_at)
        & (seen_at <= seen_open_at + F.lit(within))
    )
    return (
        sightings.distinct()
        .withColumn("seen_open_at", first_open_at)
        .dropna(subset="seen_open_at")
        .groupBy(TICKET_KEY, "seen_open_at", SHARD_COLUMN)
        .agg(F.min(F.when(is_closed_in_range, seen_at)).alias("seen_closed_at"))
    )
