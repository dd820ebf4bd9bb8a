"""Repeatable stratified samples of an exact size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.joins import null_safe_join
from ticketmill.storage.scratch import materialize

_BUCKET_BITS = 14


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], row_id: str, one_in: int, seed: int
) -> DataFrame:
    """Draw exactly ceil(n / one_in) of each stratum's n rows, with ``sample_weight`` n / drawn.

    The rows with the least hash of ``seed`` and their unique ``row_id`` are drawn, so the sample does
    not depend on input order. No stratum is sorted as a whole: its rows are counted per range of
    hashes, and only the ranges below the quota are ranked, each on its own.
    """
    hashed = rows.withColumn("_lot", F.xxhash64(F.lit(seed), row_id))
    hashed = hashed.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))

    ascending = Window.partitionBy(*strata).orderBy("_bucket")
    size = F.sum("count").over(
        ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    before = F.sum("count").over(ascending) - F.col("count")
    quota = F.ceil(size / one_in)
    buckets = (
        hashed.groupBy(*strata, "_bucket")
        .count()
        .select(
            *strata,
            "_bucket",
            (quota - before).alias("_wanted"),
            (size / quota).alias("sample_weight"),
        )
        .filter("_wanted > 0")
    )

    place = F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_lot", row_id)
    )
    # Stored, the buckets have a known size. If it is small, they are broadcast and only contenders are shuffled.
    contenders = null_safe_join(
        hashed, materialize(buckets, "buckets"), [*strata, "_bucket"]
    )
    return (
        contenders.withColumn("_place", place)
        .filter("_place <= _wanted")
        .select(*rows.columns, "sample_weight")
    )
