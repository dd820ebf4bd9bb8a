"""Helpers for array expressions that scale linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def slice_elements(items: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` elements from ``start``, null-padded. In a lambda, ``slice`` would copy the whole array."""
    return [
        F.get(items, start + offset if offset else start) for offset in range(length)
    ]


def map_sliding_windows(
    items: Column, length: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to the elements of each full sliding window of size ``length``, in order."""
    return F.transform(
        index_range(F.size(items) - (length - 1)),
        lambda start: func(*slice_elements(items, start, length)),
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
