"""Bronze maintenance jobs: archive superseded versions and roll back bad loads.

Bronze is partitioned by load month here, so only the affected months are rewritten. Rows are moved out in
numbered batches. Each move first writes its own partition of the target table, then overwrites the bronze
partitions and records its batch ID there. A retry after a failure between these steps reuses the ID and overwrites
the target partition, so no row is lost or moved twice. Complete an interrupted job before starting the other one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import parse_id
from ticketmill.functions.times import timestamp_literal
from ticketmill.operators.cleaning import (
    ALL_CONTENT_COLUMNS,
    silver_rows,
    deduplicate_versions,
)
from ticketmill.plans.silver import SILVER
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.partitions import filter_partitions
from ticketmill.storage.scratch import materialize, materialize_measured
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTHLY_BRONZE = "bronze_complaints_by_month"
ARCHIVE = "bronze_archive"
QUARANTINE = "bronze_quarantine"
LOAD_MONTH = "load_month"
MOVE_NO = "move_no"

_ROW_LOCATOR_COLUMNS = {"_file": "_metadata.file_path", "_row": "_metadata.row_index"}


@dataclass(frozen=True)
class ArchiveResult:
    """Counts of the rows retained in bronze and archived by one run."""

    kept_rows: int
    archived_rows: int


@dataclass(frozen=True)
class RollbackResult:
    """Counts of the rows and tickets changed by one rollback."""

    quarantined_rows: int
    restored_tickets: int
    deleted_tickets: int


def get_monthly_bronze_table(warehouse: Warehouse) -> Table:
    """Return the bronze table used by these jobs, partitioned by load month."""
    return warehouse.table(MONTHLY_BRONZE, partition_by=LOAD_MONTH)


def get_moved_rows_table(warehouse: Warehouse, name: str) -> Table:
    """Return the :data:`ARCHIVE` or :data:`QUARANTINE` table of unmodified bronze rows, partitioned by move number."""
    return warehouse.table(name, partition_by=MOVE_NO)


def upsert_loads(warehouse: Warehouse, loads: DataFrame) -> Table:
    """Upsert complete loads into :func:`get_monthly_bronze_table`, replacing rows with the same ingestion time."""
    table = get_monthly_bronze_table(warehouse)
    loads_with_month = loads.withColumn(LOAD_MONTH, F.trunc("_ingested_at", "month"))
    table.replace_groups(
        loads_with_month.select(LOAD_MONTH, "_ingested_at").distinct(), loads_with_month
    )
    return table


def archive_superseded(warehouse: Warehouse, cutoff: datetime) -> ArchiveResult:
    """Archive rows loaded before ``cutoff``, keeping one copy of each ticket's latest version among them.

    Rows without an ID are also kept. The latest versions as of any time at or after the cutoff are unchanged.
    """
    bronze = get_monthly_bronze_table(warehouse).read()
    with_locators = bronze.withColumns(
        {name: F.col(source) for name, source in _ROW_LOCATOR_COLUMNS.items()}
    )
    is_candidate = _loaded_between(None, cutoff) & parse_id("unique_key").isNotNull()
    candidates = with_locators.filter(is_candidate)
    latest = deduplicate_versions(
        candidates, keep=list(_ROW_LOCATOR_COLUMNS), settle_by=ALL_CONTENT_COLUMNS
    ).select(*_ROW_LOCATOR_COLUMNS)
    superseded = materialize(
        candidates.select(*_ROW_LOCATOR_COLUMNS).join(
            latest, list(_ROW_LOCATOR_COLUMNS), "left_anti"
        ),
        "superseded",
    )

    def select_rows(to_move: bool) -> DataFrame:
        return with_locators.join(
            superseded,
            list(_ROW_LOCATOR_COLUMNS),
            "left_semi" if to_move else "left_anti",
        ).select(*bronze.columns)

    archived_count = _move_rows(warehouse, select_rows, ARCHIVE)
    result = ArchiveResult(
        get_monthly_bronze_table(warehouse).read().count(), archived_count
    )
    log.info("retention up to %s: %s", cutoff, result)
    return result


def roll_back_loads(
    warehouse: Warehouse, since: datetime, before: datetime
) -> RollbackResult:
    """Quarantine the rows loaded from ``since`` (inclusive) to ``before`` (exclusive), and repair silver.

    Only tickets whose silver row came from these loads are affected. Each is restored to its latest remaining
    version, or deleted if it has none. The same filter lets a retry find the work an interrupted run left unfinished.
    """
    bronze = get_monthly_bronze_table(warehouse).read()
    is_bad_load = _loaded_between(since, before)
    quarantined_count = _move_rows(
        warehouse,
        lambda to_move: bronze.filter(is_bad_load if to_move else ~is_bad_load),
        QUARANTINE,
    )

    silver = warehouse.table(SILVER)
    ingested_at = F.col("_ingested_at")
    affected_keys = (
        silver.read()
        .filter(
            (ingested_at >= timestamp_literal(since))
            & (ingested_at < timestamp_literal(before))
        )
        .select(TICKET_KEY)
    )
    affected_keys, affected_stats = materialize_measured(
        affected_keys, "spoilt_tickets"
    )
    versions = (
        get_monthly_bronze_table(warehouse)
        .read()
        .join(
            affected_keys,
            parse_id("unique_key") == affected_keys[TICKET_KEY],
            "left_semi",
        )
    )
    restored, restored_stats = materialize_measured(
        silver_rows(versions), "restored_tickets"
    )
    if affected_stats["row_count"]:
        silver.replace_groups(affected_keys, restored)

    result = RollbackResult(
        quarantined_count,
        restored_stats["row_count"],
        affected_stats["row_count"] - restored_stats["row_count"],
    )
    log.info("rollback of the loads from %s to %s: %s", since, before, result)
    return result


def _move_rows(
    warehouse: Warehouse, select_rows: Callable[[bool], DataFrame], target_name: str
) -> int:
    """Move ``select_rows(True)`` to the target table, keep ``select_rows(False)`` in bronze, and return the moved count."""
    bronze = get_monthly_bronze_table(warehouse)
    target = get_moved_rows_table(warehouse, target_name)
    batch_id = (bronze.last_batch() or 0) + 1
    rows_per_month = dict(select_rows(True).groupBy(LOAD_MONTH).count().collect())
    rows_to_move = (
        select_rows(True).drop(LOAD_MONTH).withColumn(MOVE_NO, F.lit(batch_id))
    )
    if rows_per_month:
        target.overwrite_partitions([batch_id], rows_to_move)
        bronze.overwrite_partitions(
            rows_per_month,
            filter_partitions(select_rows(False), LOAD_MONTH, rows_per_month),
            batch_id,
        )
    target.create(rows_to_move.schema)
    return sum(rows_per_month.values())


def _loaded_between(since: datetime | None, before: datetime) -> Column:
    """Build an ingestion time filter for ``[since, before)``. The redundant month predicate enables partition pruning."""
    ingested_at = F.col("_ingested_at")
    month = F.col(LOAD_MONTH)
    is_before_end = (ingested_at < timestamp_literal(before)) & (
        month <= timestamp_literal(before).cast("date")
    )
    return (
        is_before_end
        & (ingested_at >= timestamp_literal(since))
        & (month >= F.trunc(timestamp_literal(since), "month"))
        if since
        else is_before_end
    )
