"""Data profiling of the raw feed and of the quality issues that remain after cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import (
    MAX_DURATION_SECONDS,
    duration_seconds,
    is_closed,
)
from ticketmill.functions.text import (
    normalize_for_comparison,
    normalize_whitespace,
    without_placeholder,
)
from ticketmill.functions.times import month_start
from ticketmill.operators.cleaning import (
    clean_versions,
    collapse_whitespace,
    nullify_placeholders,
)
from ticketmill.schema import (
    SERVICE_FIELDS,
    TICKET_KEY,
    TICKET_TEXT_COLUMNS,
    TICKET_TIME_COLUMNS,
)

CATEGORY_COLUMNS = ("agency", "complaint_type", "borough", "intake_channel", "city")

# Cleaning always populates the status, so it is never null.
NULLABLE_COLUMNS = tuple(
    name
    for name in (TICKET_KEY, *TICKET_TIME_COLUMNS, *TICKET_TEXT_COLUMNS)
    if name != "status"
)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` in the given string columns, using a single scan."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = SERVICE_FIELDS
) -> DataFrame:
    """Profile each raw column: nulls, placeholders, irregular whitespace, exact cardinality and maximum length.

    Values are counted first, so each distinct value is normalized only once.
    """
    # Add a zero-count null per column so that every column gets a row, even if the table is empty.
    default_rows = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None).cast("string"), F.lit(0)
    )
    values = (
        value_counts(raw, columns)
        .union(default_rows)
        .withColumn("tidied", normalize_whitespace("value"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return values.groupBy("column_name").agg(
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        count_rows_where(
            F.isnotnull("value") & without_placeholder("tidied").isNull()
        ).alias("placeholder_count"),
        count_rows_where(F.col("tidied") != F.col("value")).alias("untidy_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def detect_load_drift(
    versions: DataFrame,
    baseline_loads: int = 8,
    z_threshold: float = 4,
    min_increase: float = 0.01,
) -> DataFrame:
    """Count nulls per load and cleaned column, and flag null rate increases as ``drifted``.

    Cleaning converts unparseable values to null, so a renamed field or a new timestamp format does not
    fail any job. It is detected here instead, as an increase over the previous ``baseline_loads`` that
    is both statistically significant (two-proportion z-test) and greater than ``min_increase``.
    """
    null_counts = (
        F.expr(f"count(*) - count({name}) AS {name}") for name in NULLABLE_COLUMNS
    )
    loads = versions.groupBy("_ingested_at").agg(
        F.count("*").alias("row_count"), *null_counts
    )
    counts = loads.unpivot(
        ["_ingested_at", "row_count"],
        list(NULLABLE_COLUMNS),
        "column_name",
        "missing_count",
    )

    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy("_ingested_at")
        .rowsBetween(-baseline_loads, -1)
    )
    current_rows = F.col("row_count")
    current_nulls = F.col("missing_count")
    baseline_rows = F.sum(current_rows).over(baseline_window)
    baseline_nulls = F.sum(current_nulls).over(baseline_window)
    pooled_rate = (current_nulls + baseline_nulls) / (current_rows + baseline_rows)
    margin_of_error = z_threshold * F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / current_rows + 1 / baseline_rows)
    )
    baseline_rate = baseline_nulls / baseline_rows
    drifted = F.coalesce(
        current_nulls / current_rows - baseline_rate
        > F.greatest(F.lit(min_increase), margin_of_error),
        F.lit(False),
    )
    return counts.select(
        "_ingested_at",
        "column_name",
        current_rows,
        current_nulls,
        baseline_rate.alias("usual_share"),
        drifted.alias("drifted"),
    )


def find_spelling_variants(
    tickets: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find categories with multiple spellings that differ only in case or whitespace."""
    spellings = value_counts(tickets, columns).dropna(subset="value")
    return (
        spellings.groupBy(
            "column_name", normalize_for_comparison("value").alias("folded")
        )
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("ticket_count"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias(
                "usual_spelling"
            ),
            (F.sum("count") - F.max("count")).alias("other_count"),
        )
        .filter(F.col("spelling_count") > 1)
    )


def compute_status_reliability(bronze: DataFrame) -> DataFrame:
    """Count versions, and mismatches between status and closing time, per agency and raw status."""
    status_columns = ["raw_status"]
    versions = clean_versions(
        bronze.withColumn("raw_status", F.col("status")), keep=status_columns
    )
    versions = nullify_placeholders(
        collapse_whitespace(versions, status_columns), status_columns
    )
    has_closed_status = F.col("raw_status").eqNullSafe("closed")
    return (
        versions.withColumn("raw_status", F.lower("raw_status"))
        .groupBy("agency", "raw_status")
        .agg(
            F.count("*").alias("version_count"),
            F.count("closed_at").alias("closed_count"),
            F.count_if(has_closed_status != is_closed()).alias("mismatch_count"),
        )
    )


def find_instant_closures(tickets: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find agency, type and month groups with tickets closed at most ``within_seconds`` after creation.

    If the pattern recurs across boroughs, it indicates a record type that is created already resolved.
    """
    valid_tickets = tickets.filter(duration_seconds().between(0, MAX_DURATION_SECONDS))
    is_instant = duration_seconds() <= within_seconds
    return (
        valid_tickets.groupBy(
            "agency", "complaint_type", month_start("created_at").alias("month")
        )
        .agg(
            F.count("*").alias("timed_count"),
            F.count_if(is_instant).alias("instant_count"),
            (F.count_if(is_instant) / F.count("*")).alias("instant_share"),
            F.count_distinct(F.when(is_instant, F.col("borough"))).alias(
                "borough_count"
            ),
        )
        .filter(F.col("instant_count") > 0)
    )
