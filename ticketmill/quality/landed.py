"""Landing zone checks: malformed lines, schema drift and reconciliation against the source service.

Input lines are rows with ``file_path``, ``line_no`` and ``line_text`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.json_text import json_type, parse_record, parse_variant
from ticketmill.functions.text import is_blank, parse_id
from ticketmill.functions.times import parse_timestamp
from ticketmill.operators.ordering import first_per_key
from ticketmill.quality.gates import report_rejects
from ticketmill.schema import SERVICE_FIELDS
from ticketmill.sources.landing import is_in_date_partition, parse_landed_records
from ticketmill.storage.scratch import materialize
from ticketmill.storage.tables import Table


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines in date partitions into ``record`` and add a ``reason``: blank, malformed, bad_key or null if valid."""
    record = F.explode(F.array(parse_record("line_text", SERVICE_FIELDS)))
    reason = (
        F.when(is_blank("line_text"), "blank")
        .when(F.col("record").isNull(), "malformed")
        .when(parse_id("record.unique_key").isNull(), "bad_key")
    )
    return (
        lines_df.filter(is_in_date_partition())
        .select("*", record.alias("record"))
        .withColumn("reason", reason)
    )


def quarantine_lines(
    lines_df: DataFrame, accepted_table: Table, quarantine_table: Table
) -> DataFrame:
    """Store valid lines as raw rows and quarantine those that would fail the silver quality gate.

    Each line is parsed once. Returns per-file counts of blank, malformed, invalid-key and valid lines.
    """
    reason = F.col("reason")
    is_valid = reason.isNull()
    is_rejected = reason != "blank"
    classified_df = materialize(
        classify_lines(lines_df).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        ),
        "lines",
    )
    accepted_table.overwrite(classified_df.filter(is_valid).select("record.*"))
    report_rejects(
        classified_df.filter(is_rejected).select(
            "file_path", "line_no", "line_text", "reason"
        ),
        quarantine_table,
    )
    return classified_df.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(reason == name).alias(f"{name}_count")
            for name in ("blank", "malformed", "bad_key")
        ),
        F.count_if(is_valid).alias("good_count"),
        F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_line"),
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return each top-level field and JSON type in the landed objects, and whether the field is in the bronze schema."""
    json_fields = F.explode(
        parse_variant("line_text").try_cast("map<string,variant>")
    ).alias("field_name", "value")
    return (
        lines_df.filter(is_in_date_partition())
        .select("file_path", json_fields)
        # Pre-aggregate per file so the large aggregation stays hash-based: min/max on strings needs a sort aggregate.
        .groupBy("file_path", "field_name", json_type("value").alias("json_type"))
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*SERVICE_FIELDS))
    )


def reconcile_days(expected_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count expected source records, landed rows, landed keys and missing records per creation day.

    Both inputs are aggregated together by day and key, so each is read once and a key's window has one row per day.
    """

    def select_day_and_key(records_df: DataFrame, is_landed: bool) -> DataFrame:
        created_day = parse_timestamp("created_date").cast("date").alias("created_day")
        return records_df.select(
            created_day, _ticket_key(), F.lit(is_landed).alias("is_landed")
        )

    combined_df = select_day_and_key(expected_df, False).union(
        select_day_and_key(
            parse_landed_records(lines_df, ["unique_key", "created_date"]), True
        )
    )
    counts_df = combined_df.groupBy("created_day", "ticket_key").agg(
        F.count_if(~F.col("is_landed")).alias("expected"),
        F.count_if("is_landed").alias("landed"),
    )
    is_key_landed = F.col("ticket_key").isNotNull() & (F.col("landed") > 0)
    flagged_df = counts_df.withColumn(
        "ever_landed", F.bool_or(is_key_landed).over(Window.partitionBy("ticket_key"))
    )
    daily_df = flagged_df.groupBy("created_day").agg(
        F.sum("expected").alias("expected_count"),
        F.sum("landed").alias("landed_count"),
        F.count_if(is_key_landed).alias("landed_keys"),
        F.expr("sum(IF(ever_landed, 0, expected))").alias("missing_count"),
    )
    return daily_df.withColumn(
        "enough_rows", F.col("landed_count") >= F.col("expected_count")
    )


def detect_source_drift(records_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return tickets that are ``missing`` from the landing zone, ``withdrawn`` from the source, or ``outdated``."""

    def get_latest_closed_at(
        versions_df: DataFrame, side: str, *order_cols: str
    ) -> DataFrame:
        closed_at_df = versions_df.select(
            _ticket_key(),
            parse_timestamp("closed_date").alias(f"{side}_closed_at"),
            *order_cols,
        )
        latest_df = first_per_key(
            closed_at_df.dropna(subset="ticket_key"),
            ["ticket_key"],
            [F.desc(name) for name in order_cols],
        )
        return latest_df.drop(*order_cols).withColumn(f"in_{side}", F.lit(True))

    source_df = get_latest_closed_at(records_df, "source", "row_id")
    landed_df = get_latest_closed_at(
        parse_landed_records(lines_df, ["unique_key", "closed_date"]),
        "landed",
        "file_path",
        "line_no",
    )
    drift_type = (
        F.when(F.col("in_landed").isNull(), "missing")
        .when(F.col("in_source").isNull(), "withdrawn")
        .when(
            ~F.col("source_closed_at").eqNullSafe(F.col("landed_closed_at")), "outdated"
        )
    )
    drift_df = (
        source_df.join(landed_df, "ticket_key", "full")
        .withColumn("finding", drift_type)
        .dropna(subset="finding")
    )
    return drift_df.select(
        "ticket_key", "finding", "source_closed_at", "landed_closed_at"
    )


def _ticket_key() -> Column:
    return F.trim("unique_key").alias("ticket_key")
