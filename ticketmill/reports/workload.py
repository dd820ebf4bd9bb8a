"""Reports on ticket intake volume and backlog."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import is_duration_valid, is_open
from ticketmill.functions.times import timestamp_literal
from ticketmill.operators.joins import null_safe_join
from ticketmill.operators.metrics import get_open_tickets
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.scratch import materialize


def daily_backlog(tickets: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute each agency's opened count, closed count and end-of-day backlog for every day in a date range.

    The backlog is a running sum of daily net flow, which avoids exploding tickets into one row per open day.
    Events outside the range are clamped to the day before ``first_day`` or the day after ``last_day``.
    """
    day_before = F.lit(first_day - timedelta(days=1))
    day_after = F.lit(last_day + timedelta(days=1))
    events = (
        tickets.filter(F.col("created_at").isNotNull() & is_duration_valid())
        .select(
            "agency",
            F.posexplode(F.array("created_at", "closed_at")).alias("closes", "time"),
        )
        .dropna(subset="time")
    )
    clamped_date = F.least(
        F.greatest(F.col("time").cast("date"), day_before), day_after
    ).alias("date")
    flows = events.groupBy("agency", clamped_date).agg(
        F.sum(1 - F.col("closes")).alias("opened_count"),
        F.sum("closes").alias("closed_count"),
    )
    flows = materialize(flows, "daily_flows")
    date_spine = (
        flows.select("agency")
        .distinct()
        .withColumn("date", F.explode(F.sequence(day_before, F.lit(last_day))))
    )
    backlog = F.sum(F.col("opened_count") - F.col("closed_count")).over(
        Window.partitionBy("agency").orderBy("date")
    )
    return (
        null_safe_join(date_spine, flows, ["agency", "date"], "left")
        .fillna({"opened_count": 0, "closed_count": 0})
        .withColumn("backlog", backlog)
        .filter(F.col("date") > day_before)
    )


def backlog_age_bands(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Count each agency's open tickets by age band, with each band's share and oldest ticket."""
    age_hours = F.col("open_age_hours")
    band = (
        F.when(age_hours.isNull(), "unknown")
        .when(age_hours < 7 * 24, "week")
        .when(age_hours < 30 * 24, "month")
        .when(age_hours < 90 * 24, "quarter")
        .otherwise("older")
    )
    band_counts = (
        get_open_tickets(tickets, as_of)
        .groupBy("agency", band.alias("age_band"))
        .agg(
            F.count("*").alias("open_count"),
            F.min(F.struct("created_at", TICKET_KEY))[TICKET_KEY].alias("oldest_id"),
        )
    )
    share = F.col("open_count") / F.sum("open_count").over(Window.partitionBy("agency"))
    return band_counts.select(
        "agency", "age_band", "open_count", share.alias("agency_share"), "oldest_id"
    )


def backlog_clearance(
    tickets: DataFrame, as_of: datetime, recent_days: int = 28
) -> DataFrame:
    """Estimate the days needed to clear each agency's backlog at its throughput over the last ``recent_days``.

    ``days_of_work`` assumes no new tickets arrive. ``days_to_clear`` assumes the recent arrival rate
    continues, and is null if there is a backlog that is not shrinking.
    """
    as_of_ts = timestamp_literal(as_of)
    lookback_start = timestamp_literal(as_of - timedelta(days=recent_days))
    created = F.col("created_at")
    closed = F.col("closed_at")
    flows = (
        tickets.filter((created <= as_of_ts) & is_duration_valid())
        .groupBy("agency")
        .agg(
            F.count_if(is_open() | (closed > as_of_ts)).alias("open_count"),
            F.count_if(created > lookback_start).alias("recently_opened"),
            F.count_if((closed > lookback_start) & (closed <= as_of_ts)).alias(
                "recently_closed"
            ),
        )
    )
    scaled_backlog = F.col("open_count") * recent_days
    net_closed = F.col("recently_closed") - F.col("recently_opened")
    days_to_clear = F.when(scaled_backlog == 0, 0.0).when(
        net_closed > 0, scaled_backlog / net_closed
    )
    return flows.withColumns(
        {
            "days_of_work": F.try_divide(scaled_backlog, "recently_closed"),
            "days_to_clear": days_to_clear,
        }
    )


def intake_by_hour_of_week(tickets: DataFrame) -> DataFrame:
    """Count tickets by channel, creation ``weekday`` (Monday is 1) and ``hour``, with their share of the channel."""
    counts = (
        tickets.filter(F.col("created_at").isNotNull())
        .groupBy(
            "intake_channel",
            (F.weekday("created_at") + 1).alias("weekday"),
            F.hour("created_at").alias("hour"),
        )
        .agg(F.count("*").alias("ticket_count"))
    )
    channel_total = F.sum("ticket_count").over(Window.partitionBy("intake_channel"))
    return counts.withColumn("channel_share", F.col("ticket_count") / channel_total)


def volume_spikes(
    tickets: DataFrame, baseline_days: int = 28, factor: int = 3, min_tickets: int = 3
) -> DataFrame:
    """Find days when a complaint type's volume exceeds ``factor`` times its mean over the preceding ``baseline_days``.

    The earliest days in the table have an incomplete baseline and are never flagged.
    """
    counts = materialize(
        tickets.filter(F.col("created_at").isNotNull())
        .groupBy("complaint_type", F.col("created_at").cast("date").alias("date"))
        .agg(F.count("*").alias("ticket_count")),
        "daily_counts",
    )
    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    first_day = counts.agg(F.min("date")).scalar()
    daily_count = F.col("ticket_count")
    baseline_total = F.col("earlier")
    return (
        counts.withColumn(
            "earlier", F.zeroifnull(F.sum(daily_count).over(baseline_window))
        )
        .filter(
            (daily_count >= min_tickets)
            & (daily_count * baseline_days > baseline_total * factor)
        )
        .filter(F.datediff("date", first_day) >= baseline_days)
        .select(*counts.columns, (baseline_total / baseline_days).alias("baseline"))
    )
