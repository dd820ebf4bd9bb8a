"""Reports on how tickets change between loads. Only bronze retains this history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.text import normalize_for_comparison
from ticketmill.functions.times import timestamp_literal
from ticketmill.operators.cleaning import (
    clean_versions,
    get_current_tickets,
    get_latest_versions,
)
from ticketmill.operators.metrics import closed_monthly_stats, closed_stats
from ticketmill.schema import TICKET_KEY, TICKET_TEXT_COLUMNS, TICKET_TIME_COLUMNS

_TRACKED_COLUMNS = ("agency", "complaint_type", "status", "closed_at")


def build_change_feed(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the inserts and updates that upserting ``source`` would make. ``goes_back`` flags reverts to an older state."""
    compared_columns = (*TICKET_TIME_COLUMNS, *TICKET_TEXT_COLUMNS)
    joined = source.join(
        target.select(TICKET_KEY, F.struct(*compared_columns).alias("stored")),
        TICKET_KEY,
        "left",
    )
    is_new = F.col("stored").isNull()
    target_updated_at = F.col("stored.last_updated_at")
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in compared_columns
    )
    return joined.select(
        TICKET_KEY,
        F.when(is_new, "insert").otherwise("update").alias("change_type"),
        F.when(~is_new, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
        F.coalesce(
            F.col("last_updated_at") < target_updated_at, target_updated_at.isNotNull()
        ).alias("goes_back"),
    ).filter(~F.col("changed_columns").eqNullSafe(""))


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticket's agency, type, status and closing time as they appeared in silver.

    Versions are first deduplicated by ticket and load, so each window partition has at most one row per
    load. A late-arriving older version is superseded by the latest one so far and starts no new period.
    """
    latest_per_load = get_latest_versions(
        bronze, per=[TICKET_KEY, "_ingested_at"]
    ).filter(F.col(TICKET_KEY).isNotNull())
    ticket_window = Window.partitionBy(TICKET_KEY).orderBy("_ingested_at")
    versioned_state = F.struct(
        "last_updated_at", "_ingested_at", F.struct(*_TRACKED_COLUMNS).alias("state")
    )
    return (
        latest_per_load.withColumn(
            "state", F.max(versioned_state).over(ticket_window)["state"]
        )
        .withColumn("state_before", F.lag("state").over(ticket_window))
        .filter(~F.col("state").eqNullSafe(F.col("state_before")))
        .select(
            TICKET_KEY,
            F.row_number().over(ticket_window).alias("version_no"),
            "state.*",
            F.col("_ingested_at").alias("valid_from"),
            F.lead("_ingested_at").over(ticket_window).alias("valid_to"),
        )
    )


def lifecycle_transitions(history: DataFrame) -> DataFrame:
    """Compute the count and mean wait time of each transition between (agency, status) states."""
    ticket_window = Window.partitionBy(TICKET_KEY).orderBy("valid_from")
    valid_from_seconds = F.unix_seconds("valid_from")
    transitions = history.select(
        TICKET_KEY,
        F.lag("agency").over(ticket_window).alias("from_agency"),
        F.lag("status").over(ticket_window).alias("from_status"),
        F.col("agency").alias("to_agency"),
        F.col("status").alias("to_status"),
        (valid_from_seconds - F.lag(valid_from_seconds).over(ticket_window)).alias(
            "wait_seconds"
        ),
    )
    return (
        transitions.filter(
            "wait_seconds IS NOT NULL AND NOT (from_agency <=> to_agency AND from_status <=> to_status)"
        )
        .groupBy("from_agency", "from_status", "to_agency", "to_status")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(TICKET_KEY).alias("ticket_count"),
            (F.avg("wait_seconds") / 3600).alias("mean_wait_hours"),
        )
    )


def handoff_cost(bronze: DataFrame) -> DataFrame:
    """Compare the count and median resolution hours of single-agency and reassigned tickets, per closing agency."""
    agencies = (
        clean_versions(bronze)
        .select(TICKET_KEY, normalize_for_comparison("agency").alias("agency"))
        .dropna()
        .distinct()
    )
    reassigned = agencies.groupBy(TICKET_KEY).count().filter("count > 1")
    route = F.when(F.col("count").isNull(), "direct").otherwise("handed")
    tickets = (
        get_current_tickets(bronze)
        .join(reassigned, TICKET_KEY, "left")
        .withColumn("route", route)
    )
    stats = closed_stats(tickets, ["agency", "route"])
    return _pivot_stats(
        stats, ["agency"], "route", ("direct", "handed"), "{}_count", "{}_median_hours"
    )


def metric_restatement(bronze: DataFrame, published_at: datetime) -> DataFrame:
    """Compare each agency's monthly closed count and median as of just before ``published_at`` with current values.

    Versions ingested before the cutoff are exploded into both views, so bronze is scanned only once.
    """
    cutoff = timestamp_literal(published_at)
    views = ("then", "now")
    applicable_views = F.when(
        F.col("_ingested_at") < cutoff, F.lit(list(views))
    ).otherwise(F.lit(["now"]))
    latest_versions = get_latest_versions(
        bronze.withColumn("view", F.explode(applicable_views)),
        [TICKET_KEY, "view"],
        keep=["view"],
    )
    closed_before_cutoff = latest_versions.filter(
        F.col(TICKET_KEY).isNotNull() & (F.col("closed_at") < cutoff)
    )
    stats = closed_monthly_stats(closed_before_cutoff, ["view", "agency"])
    return _pivot_stats(
        stats, ["agency", "month"], "view", views, "closed_{}", "median_hours_{}"
    )


def _pivot_stats(
    stats: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    pivot_values: Sequence[str],
    count_template: str,
    median_template: str,
) -> DataFrame:
    """Pivot to one row per group, with closed count and median columns per pivot value, named from the templates."""

    def pivot_metric(value: str, metric: str) -> Column:
        return F.max(F.when(F.col(pivot_column) == value, F.col(metric)))

    return stats.groupBy(*keys).agg(
        *(
            F.zeroifnull(pivot_metric(value, "closed_count")).alias(
                count_template.format(value)
            )
            for value in pivot_values
        ),
        *(
            pivot_metric(value, "median_response_time_hours").alias(
                median_template.format(value)
            )
            for value in pivot_values
        ),
    )
