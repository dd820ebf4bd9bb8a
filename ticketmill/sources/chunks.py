"""Split time ranges into daily chunks for reading from the ticket service.

Large page offsets time out on the service, so each range is split at midnight and each chunk is
paginated independently. A chunk's start is exclusive and its end is inclusive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_day(timestamp: Column) -> Column:
    """Return the date of the chunk containing ``timestamp``. Midnight belongs to the previous day."""
    return (timestamp - F.lit(timedelta(microseconds=1))).cast("date")


def split_into_days(ranges: DataFrame, after: Column, until: Column) -> DataFrame:
    """Explode each range into one row per chunk, adding ``chunk_no`` (1-based), ``chunk_start`` and ``chunk_end``.

    Both bounds are truncated to seconds. Chunks cover the range without gaps or overlaps; empty ranges yield no rows.
    """
    start = F.date_trunc("second", after)
    end = F.date_trunc("second", until)
    days = F.posexplode(F.sequence(start.cast("date"), chunk_day(end))).alias(
        "_index", "_day"
    )
    return (
        ranges.filter(start < end)
        .select("*", days)
        .select(
            *ranges.columns,
            (F.col("_index") + 1).alias("chunk_no"),
            F.greatest(start, F.col("_day").cast("timestamp")).alias("chunk_start"),
            F.least(end, F.date_add("_day", 1).cast("timestamp")).alias("chunk_end"),
        )
    )


def with_resume_point(runs: DataFrame) -> DataFrame:
    """Add ``resumed_from``: the run's cursor if it was saved with the same start date, otherwise the start date."""
    cursor = F.when(
        F.col("cursor_start_date") == F.col("start_date"), F.col("cursor_max_created")
    )
    return runs.withColumn("resumed_from", F.coalesce(cursor, "start_date"))


def split_runs_into_chunks(runs: DataFrame) -> DataFrame:
    """Split each extraction run into daily chunks, from its resume point to ``started_at``."""
    return split_into_days(
        with_resume_point(runs), F.col("resumed_from"), F.col("started_at")
    )
