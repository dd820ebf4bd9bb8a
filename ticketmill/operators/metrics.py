"""Aggregations for the gold tables: resolution time, backlog, intake volume and weather.

They accept any table with one row per ticket and derive durations from ``created_at`` and ``closed_at``.
Tickets with an invalid duration count as closed but are excluded from the percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import (
    age_hours,
    centihours,
    is_closed,
    is_open,
    to_hours,
)
from ticketmill.functions.times import month_start
from ticketmill.operators.quantiles import build_histogram, compute_quantiles
from ticketmill.schema import HEATING, TEMPERATURE_COLUMNS

AGENCY_TYPE_KEYS = ("agency", "complaint_type")

_RESOLUTION_TIME_COLUMNS = ("median_response_time_hours", "p90_response_hours")


def get_open_tickets(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the tickets without a closing time, with their ``open_age_hours``."""
    return tickets.filter(is_open()).withColumn("open_age_hours", age_hours(as_of))


def closed_stats(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the closed ticket count and the median and p90 resolution hours per group."""
    histogram = build_histogram(tickets.filter(is_closed()), keys, centihours())
    return _convert_to_hours(
        compute_quantiles(histogram, keys, [90]).toDF(
            *keys, "closed_count", *_RESOLUTION_TIME_COLUMNS
        )
    )


def closed_monthly_stats(
    tickets: DataFrame, keys: Sequence[str] = AGENCY_TYPE_KEYS
) -> DataFrame:
    """Compute :func:`closed_stats` per group and closing month."""
    return closed_stats(
        tickets.withColumn("month", month_start("closed_at")), [*keys, "month"]
    )


def open_backlog(
    tickets: DataFrame, as_of: datetime, keys: Sequence[str] = AGENCY_TYPE_KEYS
) -> DataFrame:
    """Compute the count and median age of open tickets per group."""
    histogram = build_histogram(
        get_open_tickets(tickets, as_of), keys, F.col("open_age_hours")
    )
    return compute_quantiles(histogram, keys).toDF(
        *keys, "open_count", "median_open_age_hours"
    )


def agency_performance(
    tickets: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = AGENCY_TYPE_KEYS,
    null_safe: bool = False,
) -> DataFrame:
    """Compute resolution time per group and closing month, with the group's backlog repeated on each row.

    A group with no closed tickets gets one row with a null month. Unless ``null_safe`` is set, so does
    the backlog of a group with a null key, because its tickets are not known to belong together.

    Open tickets have no closing month, so they fall under the null month of the same aggregation. A window
    function copies their metrics to the other months, which takes one scan and no join.
    """
    with_month = tickets.withColumn("month", month_start("closed_at"))
    stats = compute_quantiles(
        build_histogram(with_month, [*keys, "month"], _age_or_duration(as_of)),
        [*keys, "month"],
        [90],
    )

    shares_backlog = (
        "true" if null_safe else " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(keys)}, month IS NULL OR {shares_backlog})"
    )
    with_backlog = stats.selectExpr(
        *keys,
        "month",
        "IF(month IS NULL, 0, row_count) AS closed_count",
        "IF(month IS NULL, NULL, median) AS median_response_time_hours",
        "IF(month IS NULL, NULL, p90) AS p90_response_hours",
        f"max(IF(month IS NULL, row_count, 0)) {over_clause} AS open_count",
        f"max(IF(month IS NULL, median, NULL)) {over_clause} AS median_open_age_hours",
        f"count(month) {over_clause} AS months",
    )
    return _convert_to_hours(
        with_backlog.filter("month IS NOT NULL OR months = 0").drop("months")
    )


def borough_metrics(
    tickets: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = ("borough", "complaint_type"),
) -> DataFrame:
    """Compute resolution time and backlog per group over the whole period. Null keys form their own groups."""
    with_open_flag = tickets.withColumn("is_open", is_open())
    stats = compute_quantiles(
        build_histogram(with_open_flag, [*keys, "is_open"], _age_or_duration(as_of)),
        [*keys, "is_open"],
        [90],
    )
    agg_exprs = (
        "max(IF(is_open, 0, row_count)) AS closed_count",
        "max(median) FILTER (WHERE NOT is_open) AS median_response_time_hours",
        "max(p90) FILTER (WHERE NOT is_open) AS p90_response_hours",
        "max(IF(is_open, row_count, 0)) AS open_count",
        "max(median) FILTER (WHERE is_open) AS median_open_age_hours",
    )
    return _convert_to_hours(stats.groupBy(*keys).agg(*map(F.expr, agg_exprs)))


def channel_trends(tickets: DataFrame) -> DataFrame:
    """Count tickets per intake channel and creation month. Null channels and months form their own groups."""
    grouped = tickets.groupBy(
        "intake_channel", month_start("created_at").alias("month")
    )
    return grouped.count().withColumnRenamed("count", "complaint_count")


def filter_by_category(tickets: DataFrame, category: str = HEATING) -> DataFrame:
    """Filter to tickets of exactly this complaint type that have a creation time, and add the creation ``date``."""
    condition = (F.col("complaint_type") == category) & F.col("created_at").isNotNull()
    return tickets.filter(condition).withColumn(
        "date", F.col("created_at").cast("date")
    )


def daily_category_counts(tickets: DataFrame, category: str = HEATING) -> DataFrame:
    """Count tickets of one complaint type per creation date."""
    return (
        filter_by_category(tickets, category)
        .groupBy("date")
        .count()
        .withColumnRenamed("count", "complaint_count")
    )


def add_daily_volume(
    days: DataFrame, tickets: DataFrame, category: str = HEATING
) -> DataFrame:
    """Add ``complaint_count`` to ``days``, using 0 for days without tickets. Dates not in ``days`` are ignored."""
    return days.join(daily_category_counts(tickets, category), "date", "left").fillna(
        {"complaint_count": 0}
    )


def weather_daily_volume(
    tickets: DataFrame, weather: DataFrame, category: str = HEATING
) -> DataFrame:
    """Return each weather day's temperatures, rounded to two decimals, and its ticket count for one complaint type."""
    rounded = weather.select(
        "date", *(F.round(name, 2).alias(name) for name in TEMPERATURE_COLUMNS)
    )
    return add_daily_volume(rounded, tickets, category)


def _age_or_duration(as_of: datetime) -> Column:
    """Return the age in hours for open tickets and the duration in centihours for closed ones."""
    return F.when(is_open(), age_hours(as_of)).otherwise(centihours())


def _convert_to_hours(stats: DataFrame) -> DataFrame:
    return stats.withColumns(
        {name: to_hours(name) for name in _RESOLUTION_TIME_COLUMNS}
    )
