"""Shared operator helpers: document keys, materialization, and joining results back to documents.

Operators compute their results on narrow rows of keys and hashes, then join them to the texts once.
Wherever a join key may be skewed, both sides are plain scans of materialized data. That plan shape lets
adaptive query execution split a skewed partition, or broadcast a side that is small at runtime.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketmill.session import configure
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.scratch import (
    materialize,
    materialize_measured,
    make_scratch_path,
)

DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]
DOCUMENT_KEY_DDL = "doc bigint, text_hash bigint"

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit MD5 digest that identifies the text within a corpus."""
    return F.unhex(F.md5(text_or_empty()))


def document_key() -> dict[str, Column]:
    """Return expressions for ``DOCUMENT_KEY_COLUMNS``: two non-null integers that identify and order documents."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and a non-null ``text`` column."""
    return docs.select(*alias_columns(document_key()), text_or_empty().alias("text"))


def decode_doc_id(doc: Column | str) -> Column:
    """Recover the original, nullable ``doc_id`` from the ``doc`` key column."""
    return F.nullif(doc, F.lit(_NULL_ID_SENTINEL))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    keys: Mapping[str, Column],
    outputs: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``annotations`` to the documents on ``keys`` and return the document columns followed by ``outputs``.

    Output expressions can reference the join keys, the annotation columns and ``text``. Document columns get
    positional aliases during the join to avoid name collisions with the annotation columns.
    """
    alias_to_name = {f"_{index}": name for index, name in enumerate(docs.columns)}
    keyed_docs = docs.select("*", F.col("text").cast("string"), *keys.values()).toDF(
        *alias_to_name, "text", *keys
    )
    passthrough = {
        alias: name
        for alias, name in alias_to_name.items()
        if name.lower() not in outputs
    }
    return (
        keyed_docs.join(annotations, list(keys), how)
        .select(*passthrough, *alias_columns(outputs))
        .toDF(*passthrough.values(), *outputs)
    )


def with_offsets(
    df: DataFrame, group: str, order: list[str], weight: Column
) -> DataFrame:
    """Add ``offset``, the total weight of the group's preceding rows in a deterministic pseudo-random order.

    ``df`` is read twice and should be materialized. To handle groups of any size, each is split into ranges
    by the hash of ``order``. The range start offsets are materialized so that Spark broadcasts them only if
    they are small. With many groups they are not, and the join shares its shuffle with the running-sum window.
    """
    range_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    order_hash = F.xxhash64(*order)
    bucketed = df.withColumn("_range", F.shiftright(order_hash, 64 - range_bits))
    range_totals = bucketed.groupBy(group, "_range").agg(F.sum(weight).alias("_total"))
    preceding_weight = F.sum("_total").over(
        Window.partitionBy(group).orderBy("_range")
    ) - F.col("_total")
    range_starts = store(
        range_totals.select(group, "_range", preceding_weight.alias("_start")),
        "range_starts",
    )

    running_window = (
        Window.partitionBy(group, "_range")
        .orderBy(order_hash, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum(weight).over(running_window) - weight
    return bucketed.join(range_starts, [group, "_range"]).select(
        *df.columns, offset.alias("offset")
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also return ``row_count`` and the given aggregates, computed in the same pass."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize_measured(df, label, **metrics)


class MaterializedSplits:
    """A DataFrame written to a new scratch directory, partitioned into splits that can each be deleted after use."""

    def __init__(self, df: DataFrame, label: str, split_id: Column):
        spark = df.sparkSession
        split_df = df.withColumn("share", split_id.cast("int"))
        self._folder = HadoopDirectory(spark, make_scratch_path(spark, label))
        with _enable_shuffle_cleanup(spark):
            split_df.write.partitionBy("share").parquet(self._folder.path)
        self.rows = spark.read.schema(split_df.schema).parquet(self._folder.path)

    def share(self, number: int) -> DataFrame:
        """Return the rows of the given split."""
        return self.rows.filter(F.col("share") == number).drop("share")

    def release(self, number: int) -> None:
        """Delete the files of the given split."""
        self._folder.remove(f"share={number:d}")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Otherwise files accumulate on executors until garbage collection."""
    previous_value = configure(spark).conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
