"""Top-1 selection, row numbering and as-of joins within groups that may be too large for one task.

A window partitioned by the group keys would sort a skewed group in a single task. Instead, rows are
range-partitioned into evenly sized, ordered buckets (``_slice``), regardless of group boundaries. Each bucket
is processed independently, and one summary row per bucket carries a group's state across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.joins import null_safe_join
from ticketmill.storage.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal.

    Range bucketing is not needed here. Spark plans this as a top-1 on both sides of the shuffle, so each input
    task emits at most one row per key and a ticket with millions of duplicates cannot overload a reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``. ``order_by`` must be unique within each group."""
    # Generated ids are consecutive within a bucket, so each (bucket, group) segment only needs an offset.
    sorted_df = _assign_range_buckets(df, [*keys, *order_by]).sortWithinPartitions(
        *keys, *order_by
    )
    bucketed = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), "slices"
    )
    segments = bucketed.groupBy("_slice", *keys).agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_size")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_size")
    offsets = materialize(
        segments.select(
            "_slice", *keys, (preceding_count - F.col("_first")).alias("_shift")
        ),
        "shifts",
    )
    with_offsets = null_safe_join(bucketed, offsets, ["_slice", *keys])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str, row_id: str
) -> DataFrame:
    """Add to each row the greatest ``match`` among ``history`` rows with the same keys, at or before its time.

    ``history`` has the keys, ``time_col`` and a ``match`` struct whose leading fields determine precedence.
    Unmatched rows get null. ``row_id`` spreads rows with the same keys and time across partitions.
    """
    events = df.withColumn("_is_row", F.lit(True)).unionByName(
        history.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    bucketed = materialize(
        _assign_range_buckets(events, [*keys, time_col, "_is_row", row_id, "match"]),
        "slices",
    )
    group_key = F.struct(*keys)

    # Only the last group in a bucket can continue into a later one. With one row per bucket, this window is
    # bounded by the number of shuffle partitions.
    bucket_tails = bucketed.groupBy("_slice").agg(
        F.max(F.struct(group_key.alias("group"), "match")).alias("tail")
    )
    preceding_buckets = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = bucket_tails.select(
        "_slice", F.max("tail").over(preceding_buckets).alias("_carry")
    )

    window = Window.partitionBy("_slice", *keys).orderBy(time_col, "_is_row")
    best_match = F.max("match").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned = bucketed.repartitionById(_get_shuffle_partition_count(df), "_slice")
    matched = (
        repartitioned.withColumn("match", best_match)
        .filter("_is_row")
        .join(F.broadcast(carryover), "_slice")
    )
    carryover_match = F.when(F.col("_carry.group") == group_key, F.col("_carry.match"))
    return matched.select(
        *df.columns, F.greatest("match", carryover_match).alias("match")
    )


def _assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``_slice``.

    The boundaries come from a random sample, so the result must be materialized.
    """
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _get_shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
