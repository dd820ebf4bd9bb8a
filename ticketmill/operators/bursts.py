"""Sessionize tickets into bursts: per-key sequences in which consecutive tickets are at most a given gap apart.

Time is divided into buckets as wide as the gap. All spans that start in the same bucket belong to the same
burst, so rows are pre-aggregated per bucket before sorting. Each key's window partition then holds at most
one row per time bucket, regardless of how many tickets the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.times import time_bucket_index


def tickets_to_spans(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each ticket to a span with the keys, ``first_at``, ``last_at``, ``ticket_count`` and ``min_id``."""
    return tickets.dropna(subset=[*keys, "created_at"]).select(
        *keys,
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("ticket_count"),
        F.col("complaint_id").alias("min_id"),
    )


def assign_burst_numbers(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Aggregate spans per key and time bucket (``slot``), and assign each bucket its ``burst_no``."""
    buckets = spans.groupBy(
        *keys, time_bucket_index("first_at", max_gap).alias("slot")
    ).agg(*_span_aggregations())
    window = Window.partitionBy(*keys).orderBy("slot")
    burst_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    flagged = buckets.withColumn("after_pause", F.col("first_at") > burst_cutoff)
    return flagged.withColumn("burst_no", F.count_if("after_pause").over(window)).drop(
        "after_pause"
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge spans into bursts. Bursts have the span schema, so earlier results can be merged with new tickets."""
    return (
        assign_burst_numbers(spans, keys, max_gap)
        .groupBy(*keys, "burst_no")
        .agg(*_span_aggregations())
        .drop("burst_no")
    )


def _span_aggregations() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("ticket_count").alias("ticket_count"),
        F.min("min_id").alias("min_id"),
    ]
