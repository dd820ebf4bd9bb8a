"""Dashboard datasets. Global rankings are cheap because they run on gold aggregates rather than tickets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import is_open
from ticketmill.functions.times import from_micros, timestamp_literal, month_start
from ticketmill.operators.metrics import AGENCY_TYPE_KEYS

# Minimum monthly closed tickets per agency/type pair. Below this, a few outliers could top a ranking.
MIN_CLOSED = 10
MISSING_BOROUGH = "Unspecified/Missing"


def latest_completed_month(
    df: DataFrame, time_column: str, as_of: datetime
) -> datetime:
    """Return the latest month in ``time_column`` before the month of ``as_of``, or the previous month if there is none.

    Accepts gold rows or tickets. The month is collected separately so that later filters use literals and can be pushed down.
    """
    current_month = month_start(timestamp_literal(as_of))
    latest_time = F.coalesce(
        F.max(time_column), current_month - F.lit(timedelta(days=1))
    )
    return from_micros(
        df.filter(F.col(time_column) < current_month)
        .agg(F.unix_micros(month_start(latest_time)))
        .first()[0]
    )


def is_closed_in_month(month: datetime) -> Column:
    """Return whether a ticket was closed in the month starting at ``month``."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return (F.col("closed_at") >= timestamp_literal(month)) & (
        F.col("closed_at") < timestamp_literal(next_month)
    )


def agency_type_counts(tickets: DataFrame, month: datetime) -> DataFrame:
    """Compute the agency table's counts for one month, without percentiles. Pairs with a null key have no backlog."""
    counted_as_open = (
        is_open() & F.col("agency").isNotNull() & F.col("complaint_type").isNotNull()
    )
    grouped = tickets.filter(is_open() | is_closed_in_month(month)).groupBy(
        *AGENCY_TYPE_KEYS, timestamp_literal(month).alias("month")
    )
    return grouped.agg(
        F.count("closed_at").alias("closed_count"),
        F.count_if(counted_as_open).alias("open_count"),
    )


def filter_high_volume_pairs(
    performance: DataFrame, month: datetime, min_closed: int = MIN_CLOSED
) -> DataFrame:
    """Filter the agency table to rows for ``month`` with at least ``min_closed`` closed tickets."""
    return performance.filter(
        (F.col("month") == timestamp_literal(month))
        & (F.col("closed_count") >= min_closed)
    )


def slowest_agencies(
    performance: DataFrame, month: datetime, min_closed: int = MIN_CLOSED
) -> DataFrame:
    """Rank agency/type pairs by median resolution time for one month, slowest first."""
    rank_window = Window.orderBy(
        F.desc_nulls_last("median_response_time_hours"),
        *map(F.asc_nulls_last, AGENCY_TYPE_KEYS),
    )
    return filter_high_volume_pairs(performance, month, min_closed).select(
        F.row_number().over(rank_window).alias("rank_no"),
        *AGENCY_TYPE_KEYS,
        "month",
        "closed_count",
        "median_response_time_hours",
    )


def backlog_by_agency(
    performance: DataFrame, month: datetime, min_closed: int = MIN_CLOSED
) -> DataFrame:
    """Rank agencies by open tickets in their high-volume types. Using one month avoids double-counting the backlog."""
    rank_window = Window.orderBy(F.desc("open_count"), F.asc_nulls_last("agency"))
    return (
        filter_high_volume_pairs(performance, month, min_closed)
        .groupBy("agency")
        .agg(F.count("*").alias("pair_count"), F.sum("open_count").alias("open_count"))
        .withColumn("rank_no", F.row_number().over(rank_window))
    )


def borough_weighted_response(borough_metrics: DataFrame) -> DataFrame:
    """Average each borough's per-type medians, weighted by closed count. Null boroughs become ``MISSING_BOROUGH``."""
    median = F.col("median_response_time_hours")
    closed_count = F.col("closed_count")
    return borough_metrics.groupBy(
        F.coalesce("borough", F.lit(MISSING_BOROUGH)).alias("borough")
    ).agg(
        F.sum(closed_count).alias("closed_count"),
        (
            F.sum(median * closed_count)
            / F.sum(F.when(median.isNotNull(), closed_count))
        ).alias("weighted_median_hours"),
    )


def volume_vs_temperature(weather_volume: DataFrame) -> DataFrame:
    """Return the daily series of heating complaints and mean temperature, numbered in date order."""
    day_no = F.row_number().over(Window.orderBy("date")).alias("day_no")
    return weather_volume.select(
        "date", day_no, "temperature_2m_mean", "complaint_count"
    )


def channel_series(channel_trends: DataFrame) -> DataFrame:
    """Return zero-filled counts per channel and month, with monthly share and month-over-month change.

    The grid is built from one row per month, so the input is scanned only once.
    """
    entries = F.collect_list(F.struct(F.struct("intake_channel"), "complaint_count"))
    months = (
        channel_trends.filter("month IS NOT NULL")
        .groupBy("month")
        .agg(F.map_from_entries(entries).alias("counts"))
    )
    all_channels = F.array_distinct(
        F.flatten(F.collect_list(F.map_keys("counts")).over(Window.partitionBy()))
    )
    grid = months.withColumn("channels", all_channels).withColumn(
        "channel", F.explode("channels")
    )
    filled = grid.selectExpr(
        "month",
        "channel.intake_channel",
        "zeroifnull(counts[channel]) AS complaint_count",
    )

    count = F.col("complaint_count")
    channel_window = Window.partitionBy("intake_channel").orderBy("month")
    is_consecutive_month = F.add_months(
        F.lag("month").over(channel_window), 1
    ) == F.col("month").cast("date")
    return filled.withColumns(
        {
            "month_share": count / F.sum(count).over(Window.partitionBy("month")),
            "count_change": F.when(
                is_consecutive_month, count - F.lag(count).over(channel_window)
            ),
        }
    )
