"""Silver jobs: deduplicate bronze into one validated row per ticket, by full or incremental refresh."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.cleaning import silver_rows
from ticketmill.quality.gates import (
    observe_audit_metrics,
    validate_and_audit,
    validate_raw_ids,
)
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.shards import ShardingScheme
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.versions import maintain_silver

log = logging.getLogger(__name__)

SILVER = "silver_complaints"
SILVER_BY_MONTH = "silver_complaints_by_month"


def refresh_silver(
    warehouse: Warehouse, bronze_df: DataFrame, run_at: datetime
) -> Table:
    """Run the quality gate, append an audit row, and upsert each ticket's latest version into silver.

    Bronze is deduplicated only once: the gate reads just the raw IDs, and the audit metrics are collected
    while the rows are staged.
    """
    input_count = validate_raw_ids(bronze_df)
    tickets_df, append_audit_row = observe_audit_metrics(
        warehouse, silver_rows(bronze_df), run_at
    )

    def record_audit() -> None:
        output_count = append_audit_row()
        log.info(
            "deduplication left %d of %d rows (%d collapsed)",
            output_count,
            input_count,
            input_count - output_count,
        )

    table = warehouse.table(SILVER)
    table.upsert(tickets_df, [TICKET_KEY], keys_checked=True, when_staged=record_audit)
    return table


def refresh_silver_incremental(
    warehouse: Warehouse,
    bronze_table: AppendOnlyTable,
    run_at: datetime,
    sharding: ShardingScheme = ShardingScheme(),
) -> Table:
    """Merge bronze files added since the last call into the live silver table, then audit it.

    Produces the same rows as :func:`refresh_silver`, but processes only new loads and the affected shards.
    Records without an ID are reported and skipped, since failing on one would block every subsequent run.
    """
    table = maintain_silver(warehouse, bronze_table.read_stream(), sharding)
    validate_and_audit(warehouse, table.read(), run_at)
    return table


def publish_by_month(warehouse: Warehouse, tickets_df: DataFrame) -> Table:
    """Upsert a load into a table partitioned by creation month, rewriting only the affected partitions.

    If a corrected creation time moves a ticket to another month, its previous partition is also rewritten.
    """
    table = warehouse.table(SILVER_BY_MONTH, partition_by="created_month")
    table.upsert(
        tickets_df.withColumn("created_month", F.trunc("created_at", "month")),
        [TICKET_KEY],
    )
    return table
