"""Estimate each borough's effect on resolution time, controlling for its mix of complaint types.

The model is ln(1 + hours) = type effect + borough effect, fitted by alternating group means. These depend
only on the count and sum of each (borough, type) group, so the tickets are scanned once.
One iteration over types and boroughs is an affine map of the borough effects. It is built from the group
statistics as a sparse matrix and raised to the number of iterations by repeated squaring, so fifty
iterations take seven joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import centihours, to_hours
from ticketmill.storage.scratch import materialize


def compute_borough_pace_factors(tickets: DataFrame, sweeps: int = 50) -> DataFrame:
    """Compute ``timed_count`` and ``pace_factor`` per borough, using ``sweeps`` iterations.

    A factor above 1 means the borough is slower than its mix of complaint types would predict.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    # Wrap keys in structs to make the joins null-safe. An extra axis represents the constant term.
    axis = F.struct("borough", F.lit(False).alias("is_constant")).alias("axis")
    group_stats = materialize(
        tickets.withColumn("y", F.log1p(to_hours(centihours())))
        .dropna(subset="y")
        .groupBy(axis, F.struct("complaint_type").alias("kind"))
        .agg(F.count("*").alias("size"), F.sum("y").alias("total")),
        "pace_cells",
    )
    effects = _matrix_power(_build_iteration_matrix(group_stats), sweeps).filter(
        "source.is_constant"
    )
    counts = group_stats.groupBy(F.col("axis").alias("target")).agg(
        F.sum("size").alias("timed_count")
    )
    return counts.join(effects, "target").select(
        "target.borough", "timed_count", F.exp("weight").alias("pace_factor")
    )


def _build_iteration_matrix(group_stats: DataFrame) -> DataFrame:
    """Build the sparse matrix, as (target, source, weight) rows, that applies one iteration to the borough effects."""
    type_window = Window.partitionBy("kind")
    borough_window = Window.partitionBy("axis")
    size = F.col("size")
    type_mean = F.sum("total").over(type_window) / F.sum(size).over(type_window)
    shares = group_stats.select(
        "axis",
        "kind",
        (size / F.sum(size).over(type_window)).alias("share_of_kind"),
        (size / F.sum(size).over(borough_window)).alias("share_of_axis"),
        (F.col("total") / size - type_mean).alias("excess"),
    )
    constant_axis = F.struct(
        F.lit(None).cast("string").alias("borough"), F.lit(True).alias("is_constant")
    )
    linear_terms = _multiply_matrices(
        shares.select("axis", "kind", "share_of_axis"),
        shares.select("kind", "axis", "share_of_kind"),
    )
    offsets = shares.groupBy("axis", constant_axis).agg(
        F.expr("sum(share_of_axis * excess)")
    )
    constant_row = group_stats.sparkSession.range(1, numPartitions=1).select(
        constant_axis, constant_axis, F.lit(1.0)
    )
    return materialize(linear_terms.union(offsets).union(constant_row), "pace_sweep")


def _matrix_power(matrix: DataFrame, exponent: int) -> DataFrame:
    if exponent == 1:
        return matrix
    half_power = _matrix_power(matrix, exponent // 2)
    squared = materialize(_multiply_matrices(half_power, half_power), "pace_sweeps")
    return (
        materialize(_multiply_matrices(squared, matrix), "pace_sweeps")
        if exponent % 2
        else squared
    )


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    terms = left.toDF("target", "via", "one").join(
        right.toDF("via", "source", "other"), "via"
    )
    return terms.groupBy("target", "source").agg(
        F.expr("sum(one * other)").alias("weight")
    )
