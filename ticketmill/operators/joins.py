"""Null-safe joins and skew-resistant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.sizing import fits_broadcast

NUM_SALT_BUCKETS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The join keys appear once in the result, taken from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows that match (``left_semi``) or do not match (``left_anti``) a row of ``keys_df``."""
    return null_safe_join(df, keys_df, keys_df.columns, how)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that a change to the given keys may affect, and unaffected rows.

    Unaffected rows can be copied without a shuffle. If ``keys_df`` is too large to broadcast, splitting
    has no benefit and all rows are treated as affected.
    """
    if not fits_broadcast(keys_df):
        return df, df.filter(F.lit(False))
    return filter_by_keys(df, F.broadcast(keys_df), "left_semi"), filter_by_keys(
        df, F.broadcast(keys_df), "left_anti"
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table, handling skewed join keys. The join is null-safe.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise, ``df`` is salted
    by the hash of ``spread_by``, and each lookup row is replicated only for the salts that occur with
    its key: a rare key needs one copy, and a hot key is spread over ``NUM_SALT_BUCKETS`` tasks.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, "left")
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], "left").drop("_salt")
