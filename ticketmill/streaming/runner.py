"""Helpers for running streaming queries and replaying a stored table as a stream.

Every query uses the ``availableNow`` trigger: it processes the available input and then stops. The next
call resumes from the checkpoint, whether the previous run succeeded or failed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.scratch import make_scratch_path
from ticketmill.storage.tables import Table


def append_stream(
    stream_df: DataFrame, table: AppendOnlyTable, checkpoint: str
) -> None:
    """Append a stream to a table. The file sink's commit log guarantees exactly-once output."""
    table.create()
    _build_available_now_writer(stream_df, checkpoint).toTable(
        table.name, format="parquet"
    ).awaitTermination()


def upsert_totals(
    totals_df: DataFrame, table: Table, keys: Sequence[str], checkpoint: str
) -> None:
    """Upsert a low-cardinality streaming aggregate into a table.

    Each batch emits the new totals of the groups it changed, so the upsert is idempotent.
    """
    writer = _build_available_now_writer(totals_df, checkpoint).outputMode("update")
    upsert_writer = writer.foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df, keys, keys_checked=True)
    )
    upsert_writer.start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

    def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    _build_available_now_writer(stream_df, checkpoint).foreachBatch(
        process_with_cache
    ).start().awaitTermination()


def replay(source_df: DataFrame, delivery: Column) -> Iterator[DataFrame]:
    """Replay ``source_df`` as a file stream, one ``delivery`` value (a small integer) at a time.

    The same stream is yielded after each delivery so the caller can process the input so far. This
    backfills a streaming job's tables from history in manageable increments. Empty input produces
    one empty delivery, so that the job still creates its tables.
    """
    spark = source_df.sparkSession
    replay_dir = HadoopDirectory(spark, make_scratch_path(spark, "replay"))
    source_df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        replay_dir.child("waiting")
    )
    partition_values = (
        name.removeprefix("delivery=")
        for name in replay_dir.entries("waiting")
        if name.startswith("delivery=")
    )
    delivery_ids = sorted(map(int, partition_values))
    if not delivery_ids:
        source_df.write.parquet(replay_dir.child("waiting/delivery=0"))

    replay_dir.create("arrived")
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(replay_dir.child("arrived"))
    )
    for delivery_id in delivery_ids or [0]:
        replay_dir.move(f"waiting/delivery={delivery_id}", f"arrived/{delivery_id}")
        yield stream_df


def _build_available_now_writer(
    stream_df: DataFrame, checkpoint: str
) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
