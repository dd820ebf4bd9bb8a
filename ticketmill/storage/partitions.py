"""Helpers for reading and writing tables partitioned by a single integer or date column."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PartitionValue = int | date | None


def format_partition_name(column: str, value: PartitionValue) -> str:
    """Return the Hive-style directory name that Spark uses for the partition."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def get_partition_values(df: DataFrame, column: str) -> set[PartitionValue]:
    """Collect the distinct values of the partition column."""
    return {row[0] for row in df.select(column).distinct().collect()}


def filter_partitions(
    df: DataFrame, column: str, values: Collection[PartitionValue]
) -> DataFrame:
    """Filter to the given partitions so that Spark prunes the rest."""
    predicate = F.col(column).isin([value for value in values if value is not None])
    return df.filter(
        predicate | F.col(column).isNull() if None in values else predicate
    )


def rebalance_by_partition(df: DataFrame, column: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Unlike ``repartition``, this splits skewed partitions."""
    return df.hint("rebalance", column) if column else df
