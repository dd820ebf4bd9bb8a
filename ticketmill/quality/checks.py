"""Data quality checks for tickets: duplicates, duration bounds and freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import duration_seconds, is_duration_valid
from ticketmill.functions.times import timestamp_literal
from ticketmill.schema import TICKET_KEY


def build_quality_report(
    df: DataFrame, key: str = TICKET_KEY, per: Sequence[str] = ()
) -> DataFrame:
    """Compute duplicates, bounds violations, freshness and row count in one pass. Requires ``_duration_valid``.

    Every row with a null key counts as a duplicate and fails the quality gate.
    """
    return df.groupBy(*per).agg(
        (F.count("*") - F.count_distinct(key)).alias("duplicate_count"),
        F.count_if(~F.col("_duration_valid")).alias("bounds_violation_count"),
        F.max("_ingested_at").alias("latest_ingested_at"),
        F.count("*").alias("total_rows"),
    )


def with_passed_flag(report_df: DataFrame) -> DataFrame:
    """Add ``passed`` to a quality report. Duplicates fail the check; bounds violations are only reported."""
    return report_df.withColumn("passed", F.col("duplicate_count") == 0)


def dedup_reconciliation(versions_df: DataFrame, key: str = TICKET_KEY) -> DataFrame:
    """Return a single row reconciling counts before and after deduplication. Nulls are treated as one key."""
    version_count = F.col("count")
    return (
        versions_df.groupBy(key)
        .count()
        .agg(
            F.sum(version_count).alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.sum(version_count - 1).alias("rows_collapsed"),
            F.count_if(version_count > 1).alias("repeated_ids"),
            F.max(version_count).alias("max_versions"),
            F.sum(F.when(F.col(key).isNull(), version_count)).alias("null_id_rows"),
        )
        .fillna(0)
    )


def duplicate_count(df: DataFrame, key: str = TICKET_KEY) -> DataFrame:
    """Return a single row counting the rows that deduplication would remove. Nulls are treated as one key."""
    return dedup_reconciliation(df, key).select(
        F.col("rows_collapsed").alias("duplicate_count")
    )


def find_bounds_violations(tickets_df: DataFrame) -> DataFrame:
    """Return tickets whose duration is ``negative`` or ``too_long``, for correction at the source."""
    return tickets_df.filter(~is_duration_valid()).select(
        TICKET_KEY,
        "agency",
        "complaint_type",
        duration_seconds().alias("duration_seconds"),
        F.when(duration_seconds() < 0, "negative")
        .otherwise("too_long")
        .alias("reason"),
    )


def compute_freshness(tickets_df: DataFrame) -> DataFrame:
    """Return a single row with the latest ingestion time and the row count."""
    return tickets_df.selectExpr(
        "max(_ingested_at) AS latest_ingested_at", "count(*) AS total_rows"
    )


def freshness_by_agency(
    tickets_df: DataFrame, as_of: datetime, cadence: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return row counts and latest timestamps per agency and overall, flagged stale if not loaded within ``cadence``."""
    source_col_by_alias = {
        "latest_ingested_at": "_ingested_at",
        "latest_created_at": "created_at",
    }
    agency_df = tickets_df.groupBy("agency").agg(
        F.count("*").alias("total_rows"),
        *(
            F.max(source_col).alias(name)
            for name, source_col in source_col_by_alias.items()
        ),
    )
    # Unlike a rollup, a global aggregate returns a row even when the table is empty.
    total_df = agency_df.agg(
        F.zeroifnull(F.sum("total_rows")).alias("total_rows"),
        *(F.max(name).alias(name) for name in source_col_by_alias),
    )
    combined_df = agency_df.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    return combined_df.withColumn(
        "is_stale",
        F.coalesce(
            F.col("latest_ingested_at") < timestamp_literal(as_of - cadence),
            F.lit(True),
        ),
    )
