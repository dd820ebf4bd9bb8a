"""Intake windows, sessions and alerts over streams of new tickets, where each ticket arrives once.

Tickets can arrive weeks after creation and must still be counted, so these streams use no watermark.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import is_open
from ticketmill.functions.times import timestamp_literal
from ticketmill.operators.bursts import merge_spans, tickets_to_spans
from ticketmill.operators.joins import split_by_keys
from ticketmill.operators.metrics import filter_by_category
from ticketmill.schema import HEATING, TICKET_KEY
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.partitions import get_partition_values
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.runner import append_stream, run_foreach_batch, upsert_totals

INTAKE_WINDOWS = "intake_windows"
ADDRESS_SESSIONS = "address_sessions"
FREEZING_ALERTS = "freezing_alerts"

END_MONTH = "end_month"

_SESSION_KEYS = ("incident_address", "complaint_type")


def count_intake(
    warehouse: Warehouse,
    tickets: DataFrame,
    length: str = "24 hours",
    every: str = "6 hours",
) -> Table:
    """Maintain total and heating ticket counts per borough over sliding windows of creation time.

    State holds one row per window and borough, so it grows with the time range rather than ticket volume.
    """
    table = warehouse.table(INTAKE_WINDOWS)
    totals_df = (
        tickets.groupBy(F.window("created_at", length, every), "borough")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(F.col("complaint_type") == HEATING).alias("heating_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "borough",
            "ticket_count",
            "heating_count",
        )
    )
    upsert_totals(
        totals_df,
        table,
        ["window_start", "borough"],
        warehouse.checkpoint(INTAKE_WINDOWS),
    )
    return table


def track_sessions(
    warehouse: Warehouse, tickets: DataFrame, gap: timedelta = timedelta(hours=6)
) -> Table:
    """Sessionize tickets by address and complaint type into a table partitioned by session end month.

    Each batch is merged with the existing sessions in the months it could affect, so a late ticket may
    merge two sessions. Counts are additive, so the table records its last batch ID and replays are skipped.
    """
    table = warehouse.table(ADDRESS_SESSIONS, partition_by=END_MONTH)

    def merge_batch(spans_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            return
        months = set()
        existing_df = spans_df.filter(F.lit(False))
        if table.exists():
            months = _get_candidate_end_months(table.read(), spans_df, gap)
            existing_df = table.read_partitions(months).drop(END_MONTH)
        affected_df, unaffected_df = split_by_keys(
            existing_df, spans_df.select(*_SESSION_KEYS)
        )
        sessions_df = merge_spans(
            spans_df.unionByName(affected_df), _SESSION_KEYS, gap
        ).unionByName(unaffected_df)
        table.overwrite_partitions(
            months,
            sessions_df.withColumn(END_MONTH, _truncate_to_month(F.col("last_at"))),
            batch_id,
        )

    run_foreach_batch(
        tickets_to_spans(tickets, _SESSION_KEYS),
        merge_batch,
        warehouse.checkpoint(ADDRESS_SESSIONS),
    )
    return table


def raise_freezing_alerts(
    warehouse: Warehouse,
    tickets: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    patience: timedelta = timedelta(hours=24),
) -> AppendOnlyTable:
    """Append an alert for each heating ticket created on a freezing day and open longer than ``patience``."""
    freezing_days_df = weather.filter(F.col("temperature_2m_min") < 0)
    is_overdue = F.coalesce("closed_at", timestamp_literal(as_of)) > F.col(
        "created_at"
    ) + F.lit(patience)
    alerts_df = (
        filter_by_category(tickets)
        .filter(is_overdue)
        .join(freezing_days_df, "date")
        .select(
            TICKET_KEY,
            "created_at",
            "borough",
            "incident_address",
            "temperature_2m_min",
            is_open().alias("still_open"),
        )
    )
    table = warehouse.log(FREEZING_ALERTS, alerts_df.schema)
    append_stream(alerts_df, table, warehouse.checkpoint(FREEZING_ALERTS))
    return table


def _get_candidate_end_months(
    sessions_df: DataFrame, spans_df: DataFrame, gap: timedelta
) -> set[date]:
    """Return the end months of existing sessions that could be within ``gap`` of a new ticket.

    Both sides are aggregated to one row per month, so little data is collected and compared on the driver.
    """
    lookback_month = _truncate_to_month(F.col("first_at") - F.lit(gap))
    month_range = F.sequence(
        lookback_month,
        _truncate_to_month(F.col("first_at")),
        F.make_ym_interval(months=F.lit(1)),
    )
    incoming_months = get_partition_values(
        spans_df.select(F.explode(month_range).alias("month")), "month"
    )
    candidates_df = sessions_df.filter(
        F.col(END_MONTH) >= min(incoming_months, default=date.max)
    )
    existing_ranges = (
        candidates_df.groupBy(END_MONTH).agg(F.min(lookback_month)).collect()
    )
    return {
        end
        for end, start in existing_ranges
        if any(start <= month <= end for month in incoming_months)
    }


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(timestamp, "month")
