"""Approximate metrics from compact sketches that can be stored and merged.

Monthly sketches are built from the tickets once. Metrics for longer periods are computed by merging
the stored sketches, without rescanning the tickets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import centihours, to_hours
from ticketmill.functions.times import month_start

# A KLL sketch of this size takes about 50 kB and has a rank error below 0.2% at 99% confidence.
_KLL_SIZE = 2000
# 2**14 HyperLogLog registers take 16 kB and have a standard error of 0.8%.
_HLL_BITS = 14
# Number of tasks that partially merge the input tasks' sketches before a single task does the final merge.
_MERGE_PARTITIONS = 512


def resolution_summaries(tickets: DataFrame) -> DataFrame:
    """Compute the exact ``timed_count`` and a quantile ``sketch`` of centihours per agency and closing month."""
    return (
        tickets.withColumn("centihours", centihours())
        .dropna(subset="centihours")
        .groupBy("agency", month_start("closed_at").alias("month"))
        .agg(
            F.count("*").alias("timed_count"),
            F.kll_sketch_agg_bigint("centihours", _KLL_SIZE).alias("sketch"),
        )
    )


def resolution_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate each agency's p50, p90 and p99 hours per stored month, plus an overall row with a null month."""
    periods = _with_overall_total(
        summaries, "agency", "timed_count", F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    )
    percentile_cols = (
        to_hours(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        ).alias(f"p{percentile}_hours")
        for percentile in (50, 90, 99)
    )
    return periods.select("agency", "month", "timed_count", *percentile_cols)


def address_summaries(tickets: DataFrame) -> DataFrame:
    """Compute the exact ``ticket_count`` and a HyperLogLog ``sketch`` of addresses per borough and creation month."""
    # Hash the address first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("incident_address"), _HLL_BITS)
    return (
        tickets.dropna(subset=["incident_address", "created_at"])
        .groupBy("borough", month_start("created_at").alias("month"))
        .agg(F.count("*").alias("ticket_count"), sketch.alias("sketch"))
    )


def distinct_addresses(summaries: DataFrame) -> DataFrame:
    """Estimate each borough's distinct address count per stored month, plus an overall row with a null month."""
    periods = _with_overall_total(
        summaries, "borough", "ticket_count", F.hll_union_agg("sketch")
    )
    return periods.select(
        "borough",
        "month",
        "ticket_count",
        F.hll_sketch_estimate("sketch").alias("address_estimate"),
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.002) -> DataFrame:
    """Return the heavy hitters: every value in more than ``min_share`` of non-null rows, and none below half of that.

    Each task keeps a fixed-size frequent-items sketch whose error is below a quarter of ``min_share``.
    Filtering the estimates at three quarters of ``min_share`` therefore guarantees both bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    partial_sketches = (
        df.dropna(subset=column)
        .withColumn("_merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("_merger")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        )
    )
    # Group by a constant: on an empty partition, a global aggregate would combine zero sketches, which Spark cannot do.
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("row_count").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    estimates = summary.select(
        F.inline("top").alias(column, "row_estimate"), "total_rows"
    )
    return estimates.filter(
        F.col("row_estimate") >= F.col("total_rows") * min_share * 0.75
    )


def _with_overall_total(
    summaries: DataFrame, key: str, count_col: str, merged_sketch: Column
) -> DataFrame:
    overall = summaries.groupBy(key).agg(
        F.sum(count_col).alias(count_col), merged_sketch.alias("sketch")
    )
    return summaries.unionByName(overall, allowMissingColumns=True)
