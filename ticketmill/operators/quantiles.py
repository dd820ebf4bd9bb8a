"""Exact medians and percentiles of integer values, computed from histograms.

Spark's built-in exact percentile collects each group's values in a single task's memory. Here rows are
first counted per value, which allows map-side aggregation and spreads skewed groups across all reducers.
Only the histogram is then sorted per group, and its size is bounded by the value range (4.4
million centihours in five years), not by the number of tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: Sequence[Column | str], value: Column
) -> DataFrame:
    """Count rows per ``keys`` and ``value``, including null values, in a ``weight`` column."""
    return (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(F.expr("count(*) AS weight"))
    )


def merge_histograms(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up histograms to the coarser grain given by ``keys``."""
    return histogram.groupBy(*keys, "value").agg(F.expr("sum(weight) AS weight"))


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's inclusive running count (``up_to``) and total count (``in_all``) of non-null values."""
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.expr("sum(IF(value IS NULL, 0, weight))")
    return histogram.withColumns(
        {
            "up_to": non_null_count.over(running_window),
            "in_all": non_null_count.over(group_window),
        }
    )


def compute_quantiles(
    histogram: DataFrame, keys: Sequence[str], percents: Sequence[int] = ()
) -> DataFrame:
    """Compute the row count, median and percentiles of each group from a histogram.

    ``row_count`` counts all rows. Over the n non-null values, ``median`` is the mean of the two middle
    values and ``p<percent>`` is the value at ascending rank ceil(n * percent / 100). Both are null if n is 0.
    """
    agg_exprs = (
        "sum(weight) AS row_count",
        "(min(value) FILTER (WHERE up_to * 2 >= in_all) + min(value) FILTER (WHERE up_to * 2 > in_all)) / 2 AS median",
        *(
            f"min(value) FILTER (WHERE up_to * 100 >= in_all * {percent:d}) AS p{percent}"
            for percent in percents
        ),
    )
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )
