"""Resolution time reports that go beyond the medians in the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import (
    centihours,
    is_chronological,
    is_duration_valid,
    is_closed,
    to_hours,
)
from ticketmill.functions.times import (
    timestamp_literal,
    month_start,
    parse_timestamp,
    count_whole_periods,
)
from ticketmill.operators.cleaning import get_current_tickets
from ticketmill.operators.metrics import AGENCY_TYPE_KEYS
from ticketmill.operators.quantiles import (
    build_histogram,
    merge_histograms,
    compute_quantiles,
    with_cumulative_counts,
)


def build_duration_histogram(
    tickets: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Build a histogram of resolution times, in centihours, for tickets with a valid duration."""
    return build_histogram(tickets.filter(is_closed()), keys, centihours()).filter(
        F.col("value").isNotNull()
    )


def resolution_cube(tickets: DataFrame) -> DataFrame:
    """Compute exact median, p90 and p99 resolution hours citywide, by agency, by borough and by both."""
    grain = F.element_at(
        F.lit(["agency_borough", "agency", "borough", "all"]),
        F.grouping_id().cast("int") + 1,
    )
    grouping_sets = [
        ["agency", "borough", "value"],
        ["agency", "value"],
        ["borough", "value"],
        ["value"],
    ]
    histogram = (
        build_duration_histogram(tickets, ["agency", "borough"])
        .groupingSets(grouping_sets, "value", "agency", "borough")
        .agg(grain.alias("grain"), F.sum("weight").alias("weight"))
    )
    keys = ["grain", "agency", "borough"]
    percentile_cols = (
        to_hours(name).alias(f"{name}_hours") for name in ("median", "p90", "p99")
    )
    return compute_quantiles(histogram, keys, [90, 99]).select(
        *keys, F.col("row_count").alias("timed_count"), *percentile_cols
    )


def rolling_trend(tickets: DataFrame, months: int = 3) -> DataFrame:
    """Compute each agency's monthly median, previous month's median and rolling median over the last ``months``.

    Each monthly histogram is replicated into every window that includes it, so the rolling median is
    exact over the underlying tickets and the input is scanned only once.
    """
    keys = ["agency", "month", "rolling"]
    # Step -1 feeds the month's own median; step n >= 0 feeds the rolling median n months later.
    histograms = (
        build_duration_histogram(
            tickets, ["agency", month_start("closed_at").alias("month")]
        )
        .withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(months - 1))))
        .withColumn("rolling", F.col("step") >= 0)
        .withColumn("month", F.expr("month + make_ym_interval(0, greatest(step, 0))"))
    )
    medians = (
        compute_quantiles(merge_histograms(histograms, keys), keys)
        .groupBy("agency", "month")
        .agg(
            F.expr("max(row_count) FILTER (WHERE NOT rolling)").alias("timed_count"),
            to_hours(F.expr("max(median) FILTER (WHERE NOT rolling)")).alias(
                "median_hours"
            ),
            to_hours(F.expr("max(median) FILTER (WHERE rolling)")).alias(
                "rolling_median_hours"
            ),
        )
        .dropna(subset="timed_count")
    )
    previous_month_window = (
        Window.partitionBy("agency")
        .orderBy(F.expr("year(month) * 12 + month(month)"))
        .rangeBetween(-1, -1)
    )
    previous_median = (
        F.max("median_hours").over(previous_month_window).alias("previous_median_hours")
    )
    return medians.select(
        "agency",
        "month",
        "timed_count",
        "median_hours",
        previous_median,
        "rolling_median_hours",
    )


def borough_equity(tickets: DataFrame) -> DataFrame:
    """Count each borough's tickets that were resolved slower or faster than the citywide median for their type.

    A value is strictly above the median if and only if at least half of all values are below it, so
    cumulative counts in each type's histogram are enough and no join back to the tickets is needed.
    """
    ranked = with_cumulative_counts(
        build_duration_histogram(tickets, ["complaint_type", "borough"]),
        ["complaint_type"],
    )
    weight = F.col("weight")
    tie_count = F.sum(weight).over(Window.partitionBy("complaint_type", "value"))
    ranked = ranked.withColumn("below", F.col("up_to") - tie_count)
    borough_counts = ranked.groupBy("borough").agg(
        F.sum(weight).alias("timed_count"),
        F.sum(F.when(F.col("below") * 2 >= F.col("in_all"), weight).otherwise(0)).alias(
            "slower_count"
        ),
        F.sum(F.when(F.col("up_to") * 2 <= F.col("in_all"), weight).otherwise(0)).alias(
            "faster_count"
        ),
    )
    return borough_counts.withColumn(
        "slower_share", F.col("slower_count") / F.col("timed_count")
    )


def cohort_closure_rates(
    tickets: DataFrame, as_of: datetime, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute each monthly cohort's closure rate per horizon in days, excluding tickets younger than the horizon."""
    deadline = F.col("created_at") + F.make_dt_interval("horizon_days")
    return (
        tickets.filter(is_chronological())
        .withColumns(
            {
                "month": month_start("created_at"),
                "horizon_days": F.explode(F.lit(list(horizons))),
            }
        )
        .filter(deadline <= timestamp_literal(as_of))
        .groupBy("agency", "month", "horizon_days")
        .agg(
            F.count("*").alias("eligible_count"),
            F.count_if(F.col("closed_at") <= deadline).alias("closed_count"),
        )
        .withColumn("closed_share", F.col("closed_count") / F.col("eligible_count"))
    )


def due_date_compliance(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize due date compliance by agency and complaint type. The due date is only available in bronze."""
    due = F.col("due_at")
    compliance_status = (
        F.when(~is_duration_valid(), "invalid")
        .when(F.col("closed_at") <= due, "on_time")
        .when(is_closed(), "late")
        .when(due < timestamp_literal(as_of), "overdue")
        .otherwise("pending")
    )
    tickets = get_current_tickets(
        bronze.withColumn("due_at", parse_timestamp("due_date")), keep=["due_at"]
    )
    statuses = ("invalid", "on_time", "late", "overdue", "pending")
    return (
        tickets.dropna(subset="due_at")
        .withColumn("standing", compliance_status)
        .groupBy(*AGENCY_TYPE_KEYS)
        .agg(
            *(
                F.count_if(F.col("standing") == status).alias(f"{status}_count")
                for status in statuses
            )
        )
        .withColumn(
            "on_time_share",
            F.expr(
                "try_divide(on_time_count, on_time_count + late_count + overdue_count)"
            ),
        )
    )


def survival_curves(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each agency's Kaplan-Meier estimate of the probability that a ticket is still open, by age in days.

    Tickets still open at ``as_of`` are right-censored: they stay in the risk set up to their age at that time.
    """
    as_of_ts = timestamp_literal(as_of)
    age_days = count_whole_periods(
        "created_at", F.least("closed_at", as_of_ts), timedelta(days=1)
    ).cast("int")
    age_window = Window.partitionBy("agency").orderBy("age_days")
    return (
        tickets.filter((F.col("created_at") <= as_of_ts) & is_chronological())
        .groupBy("agency", age_days.alias("age_days"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(F.col("closed_at") <= as_of_ts).alias("closed_count"),
        )
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(
                Window.partitionBy("agency").orderBy(F.desc("age_days"))
            ),
        )
        .filter(F.col("closed_count") > 0)
        .withColumn(
            "still_open_share",
            F.product(1 - F.col("closed_count") / F.col("at_risk")).over(age_window),
        )
    )
