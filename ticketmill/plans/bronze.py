"""Bronze job: append new landing files to the raw table exactly once."""

from __future__ import annotations

import logging

from ticketmill.schema import BRONZE_SCHEMA
from ticketmill.sources.landing import LandingZone, parse_raw_rows, add_lineage_columns
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.runner import append_stream

log = logging.getLogger(__name__)

BRONZE = "bronze_complaints"


def bronze_table(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the bronze table, which has one row of raw strings per landed line, plus lineage columns."""
    return warehouse.log(BRONZE, BRONZE_SCHEMA)


def ingest_bronze(
    warehouse: Warehouse, landing: LandingZone, files_per_batch: int | None = None
) -> int:
    """Ingest files not yet recorded in the stream checkpoint, then stop and return the table's row count."""
    table = bronze_table(warehouse)
    append_stream(
        add_lineage_columns(parse_raw_rows(landing.line_stream(files_per_batch))),
        table,
        warehouse.checkpoint(BRONZE),
    )
    row_count = table.read().count()
    log.info("%s holds %d rows", table.name, row_count)
    return row_count
