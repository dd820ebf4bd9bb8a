"""Tables with one row per ticket, partitioned by ticket ID for efficient upserts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.ordering import first_per_key
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.scratch import materialize_measured
from ticketmill.storage.tables import Table

SHARD_COLUMN = "id_shard"


@dataclass(frozen=True)
class ShardingScheme:
    """Assigns ranges of ``span`` consecutive ticket IDs to ``count`` shards, round-robin.

    Ticket IDs are sequential and updates mostly affect recent tickets, so a load touches only a few
    shards, provided that ``span * count`` covers the IDs in use. Increase ``span`` beyond a billion
    tickets. There are never more than ``count`` partitions, regardless of the ID range. A table's
    sharding scheme must not change after its first write.
    """

    span: int = 1_000_000
    count: int = 1024

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the shard column, which is null for rows without a ticket ID."""
        range_index = F.call_function("div", F.col(TICKET_KEY), F.lit(self.span))
        return df.withColumn(
            SHARD_COLUMN, F.pmod(range_index, F.lit(self.count)).cast("int")
        )


def upsert_latest_versions(
    table: Table,
    incoming_df: DataFrame,
    shards: Collection[int],
    order_by: Sequence[Column],
) -> None:
    """Rank incoming versions against the existing ones in ``shards`` and upsert the latest per ticket.

    Stale and replayed versions are ignored, so the result is independent of arrival order and batching.
    Only incoming tickets are ranked, and shards without a newer version are not rewritten.
    """
    existing_df = read_shards(table, shards, incoming_df).join(
        incoming_df.select(TICKET_KEY).distinct(), TICKET_KEY
    )
    candidates_df = incoming_df.withColumn("_new", F.lit(True)).unionByName(
        existing_df.withColumn("_new", F.lit(False))
    )
    upsert_changes(
        table,
        first_per_key(candidates_df, [TICKET_KEY], [*order_by, F.col("_new")])
        .filter("_new")
        .drop("_new"),
    )


def upsert_changes(table: Table, changes_df: DataFrame) -> None:
    """Upsert one row per ticket, rewriting only the affected shards. Empty input only ensures the table exists."""
    changes_df, metrics = materialize_measured(
        changes_df, "changes", shards=F.collect_set(SHARD_COLUMN)
    )
    if shards := metrics["shards"]:
        unchanged_df = read_shards(table, shards, changes_df).join(
            changes_df.select(TICKET_KEY), TICKET_KEY, "left_anti"
        )
        table.overwrite_partitions(shards, changes_df.unionByName(unchanged_df))
    else:
        table.create(changes_df.schema)


def read_shards(
    table: Table, shards: Collection[int], template_df: DataFrame
) -> DataFrame:
    """Read the given shards, or return an empty DataFrame with ``template_df``'s schema if the table is missing."""
    return (
        table.read_partitions(shards)
        if table.exists()
        else template_df.filter(F.lit(False))
    )
