"""Incrementally update the agency performance table from new loads, without a full scan of bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.cleaning import (
    TIE_BREAKERS,
    latest_first_order,
    get_latest_versions,
)
from ticketmill.operators.joins import filter_by_keys
from ticketmill.operators.metrics import AGENCY_TYPE_KEYS, agency_performance
from ticketmill.plans.gold import AGENCY_PERFORMANCE
from ticketmill.schema import TICKET_KEY, TICKET_TIME_COLUMNS
from ticketmill.storage.scratch import materialize, materialize_measured
from ticketmill.storage.shards import SHARD_COLUMN, ShardingScheme
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse

TICKET_STATE = "agency_ticket_state"

_STATE_COLUMNS = (
    TICKET_KEY,
    *AGENCY_TYPE_KEYS,
    *TICKET_TIME_COLUMNS,
    "_ingested_at",
    *TIE_BREAKERS,
)


def apply_increment(
    warehouse: Warehouse,
    increment: DataFrame,
    as_of: datetime,
    sharding: ShardingScheme = ShardingScheme(),
) -> Table:
    """Merge new bronze rows into the agency table, recomputing only changed tickets' old and new agency/type pairs.

    A narrow state table stores each ticket's current version. It is updated last, so a retry after a
    failure detects the same changes, and a rerun after success detects none. Pairs that are not
    recomputed keep the open ticket ages from the run that last wrote them.
    """
    state = warehouse.table(TICKET_STATE, partition_by=SHARD_COLUMN)
    gold = warehouse.table(AGENCY_PERFORMANCE.name)
    versions = sharding.assign(
        get_latest_versions(increment).select(*_STATE_COLUMNS).dropna(subset=TICKET_KEY)
    )
    incoming, stats = materialize_measured(
        versions, "arrivals", shards=F.collect_set(SHARD_COLUMN)
    )
    shards = stats["shards"]

    if state.exists():
        existing = state.read_partitions(shards)
        changes = materialize(_detect_changes(existing, incoming), "changes")
        affected_pairs = materialize(
            changes.select(*AGENCY_TYPE_KEYS).distinct(), "pairs"
        )
        updates = changes.filter("is_arrival").drop("is_arrival")
        affected_tickets = _upsert_versions(
            filter_by_keys(state.read(), affected_pairs, "left_semi"), updates
        )
        gold.replace_groups(affected_pairs, agency_performance(affected_tickets, as_of))
        new_state = _upsert_versions(existing, updates)
    else:
        gold.overwrite(
            AGENCY_PERFORMANCE.description.annotate(agency_performance(incoming, as_of))
        )
        new_state = incoming
    gold.describe(AGENCY_PERFORMANCE.description)
    state.overwrite_partitions(shards, new_state)
    return gold


def _upsert_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, TICKET_KEY, "left_anti").unionByName(updates)


def _detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming versions that are new or supersede an existing version, plus the versions they replace."""
    matched = existing.join(incoming, TICKET_KEY, "left_semi").withColumn(
        "is_arrival", F.lit(False)
    )
    candidates = matched.unionByName(incoming.withColumn("is_arrival", F.lit(True)))
    # Each side has at most one row per ticket. Ties keep the existing version.
    latest_first = Window.partitionBy(TICKET_KEY).orderBy(
        *latest_first_order(), "is_arrival"
    )
    return (
        candidates.withColumn("changed", F.first("is_arrival").over(latest_first))
        .filter("changed")
        .drop("changed")
    )
