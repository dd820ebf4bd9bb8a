"""Reports on extraction volume, cursor progress and late-arriving records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.times import timestamp_literal, month_start, parse_timestamp
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.quantiles import build_histogram, compute_quantiles
from ticketmill.sources.chunks import (
    chunk_day,
    split_runs_into_chunks,
    with_resume_point,
)
from ticketmill.sources.landing import (
    LandingZone,
    ingest_date,
    parse_landed_records,
    parse_run_and_page,
)
from ticketmill.sources.tickets import (
    CREATION_FIELD,
    PAGE_SIZE,
    IncrementalScan,
    ExportedTicketService,
)
from ticketmill.storage.scratch import materialize


def chunk_progress(service: ExportedTicketService, scan: IncrementalScan) -> DataFrame:
    """Return each chunk's record count, page count, running total and resulting cursor, including empty chunks."""
    chunk_stats = (
        service.matching(scan)
        .groupBy("chunk_start")
        .agg(F.count("*").alias("record_count"), F.max("cursor_time").alias("newest"))
    )
    chunks = (
        scan.chunks(chunk_stats.sparkSession)
        .join(chunk_stats, "chunk_start", "left")
        .fillna({"record_count": 0})
    )
    # One row per day of the scan, so a single window partition is enough.
    cumulative_window = Window.orderBy("chunk_start")
    return chunks.select(
        "chunk_start",
        "record_count",
        F.ceil(F.col("record_count") / scan.page_size).alias("page_count"),
        F.sum("record_count").over(cumulative_window).alias("running_total"),
        F.max("newest").over(cumulative_window).alias("cursor_after"),
    )


def summarize_runs(
    runs: DataFrame, service: ExportedTicketService, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Summarize each run independently: its resume point, its chunk, record and page counts, and its new cursor."""
    chunks = materialize(
        split_runs_into_chunks(runs).select(
            F.col("chunk_start").cast("date").alias("day"),
            "run_id",
            "started_at",
            "chunk_start",
            "chunk_end",
        ),
        "chunks",
    )
    created = F.col("created_at")
    records = service.records.select(
        "row_id", "published_at", parse_timestamp(CREATION_FIELD).alias("created_at")
    )
    chunk_stats = (
        join_lookup(
            records.withColumn("day", chunk_day(created)),
            chunks,
            ["day"],
            spread_by="row_id",
        )
        .filter((created > F.col("chunk_start")) & (created <= F.col("chunk_end")))
        .filter(F.col("published_at") <= F.col("started_at"))
        .groupBy("run_id", "day")
        .agg(F.count("*").alias("records"), F.max(created).alias("newest"))
    )
    run_totals = (
        chunks.join(chunk_stats, ["run_id", "day"], "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("chunk_count"),
            F.sum("records").alias("record_count"),
            F.sum(F.ceil(F.col("records") / page_size)).alias("page_count"),
            F.max("newest").alias("newest"),
        )
    )
    count_cols = (
        F.zeroifnull(name).alias(name)
        for name in ("chunk_count", "record_count", "page_count")
    )
    return (
        with_resume_point(runs)
        .join(run_totals, "run_id", "left")
        .select(
            "run_id",
            "resumed_from",
            *count_cols,
            F.greatest("resumed_from", "newest").alias("new_cursor"),
        )
    )


def compute_high_water_marks(lines: DataFrame) -> DataFrame:
    """Compute the record count and running maximum creation time for each ingest date.

    Creation times after the ingest date are invalid and ignored, since such a cursor would skip real records.
    """
    created = parse_timestamp("created_date")
    valid_created = F.when(created.cast("date") <= F.col("ingest_date"), created)
    records = parse_landed_records(lines, ["created_date"]).select(
        ingest_date(), "created_date"
    )
    daily_stats = records.groupBy("ingest_date").agg(
        F.count("*").alias("record_count"), F.max(valid_created).alias("newest")
    )
    # One row per day, so a single window partition is enough.
    cumulative_window = Window.orderBy("ingest_date")
    return daily_stats.select(
        "ingest_date",
        "record_count",
        F.max("newest").over(cumulative_window).alias("cursor_after"),
    )


def profile_publication_delays(
    service: ExportedTicketService, scan: IncrementalScan
) -> DataFrame:
    """Compute publication delay percentiles per creation month, with delays rounded up to whole hours.

    A lookback equal to a percentile's delay is guaranteed to capture that share of the records.
    """
    delay_hours = F.expr(
        "ceil(greatest(unix_micros(published_at) - unix_micros(cursor_time), 0) / 3600000000)"
    )
    histogram = build_histogram(
        service.matching(scan), [month_start("cursor_time").alias("month")], delay_hours
    )
    delay_cols = (f"{stat}_delay_hours" for stat in ("median", "p90", "p99", "max"))
    return compute_quantiles(histogram, ["month"], [90, 99, 100]).toDF(
        "month", "record_count", *delay_cols
    )


def build_run_manifest(
    landing: LandingZone, run_time: datetime, resumed_from: datetime
) -> DataFrame:
    """List each file of the run at ``run_time`` with its page number, daily chunk, record count and time range.

    All statistics are computed from the landed files. ``resumed_from`` is the start of the run's first chunk.
    """
    records = parse_landed_records(
        landing.lines(landing.run_files(run_time)), [CREATION_FIELD]
    )
    created = parse_timestamp(CREATION_FIELD)
    file_stats = records.groupBy("file_path").agg(
        F.count("*").alias("record_count"),
        F.min(created).alias("first_created_at"),
        F.max(created).alias("last_created_at"),
    )
    day_start = chunk_day(F.col("first_created_at")).cast("timestamp")
    chunk_start = F.greatest(
        day_start, timestamp_literal(resumed_from.replace(microsecond=0))
    ).alias("chunk_start")
    return file_stats.select(
        "file_path", *parse_run_and_page(), chunk_start, *file_stats.columns[1:]
    )
