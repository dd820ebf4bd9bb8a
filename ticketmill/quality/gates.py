"""Quality gates that block invalid rows from being published, and their audit logging."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ticketmill.functions.text import parse_id
from ticketmill.functions.times import timestamp_literal
from ticketmill.operators.cleaning import flag_duration
from ticketmill.quality.checks import build_quality_report, with_passed_flag
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT_LOG = "quality_checks"
AUDIT_SCHEMA = StructType(
    [
        StructField("run_at", TimestampType()),
        StructField("duplicate_count", LongType()),
        StructField("bounds_violation_count", LongType()),
        StructField("latest_ingested_at", TimestampType()),
        StructField("total_rows", LongType()),
    ]
)


class QualityGateError(ValueError):
    """Rows that were about to be published have null or repeated ids."""


def audit_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the audit log table, which has one row per run that passed the quality gate."""
    return warehouse.log(AUDIT_LOG, AUDIT_SCHEMA)


def validate_and_audit(
    warehouse: Warehouse, tickets_df: DataFrame, run_at: datetime
) -> Row:
    """Validate tickets that have a ``_duration_valid`` flag, append the metrics to the audit log and return them.

    Raises :class:`QualityGateError` on null or duplicate IDs, before writing to any table.
    """
    report = (
        with_passed_flag(build_quality_report(tickets_df))
        .withColumn("run_at", timestamp_literal(run_at))
        .toArrow()
    )
    metrics = Row(**report.to_pylist()[0])
    if not metrics.passed:
        raise QualityGateError(
            f"{metrics.duplicate_count} of {metrics.total_rows} rows have a null or repeated complaint_id"
        )
    audit_log(warehouse).append(warehouse.spark.createDataFrame(report))
    log.info(
        "%d of %d tickets have an implausible duration",
        metrics.bounds_violation_count,
        metrics.total_rows,
    )
    return metrics


def validate_raw_ids(bronze_df: DataFrame) -> int:
    """Return the bronze row count, or raise :class:`QualityGateError` if any ID is missing or unparseable.

    Deduplication guarantees unique IDs, so this single-column scan is the only validation its output needs.
    """
    total_count, valid_id_count = bronze_df.agg(
        F.count("*"), F.count(parse_id("unique_key"))
    ).first()
    if valid_id_count < total_count:
        raise QualityGateError(
            f"{total_count - valid_id_count} of {total_count} rows have a null or repeated complaint_id"
        )
    return total_count


def observe_audit_metrics(
    warehouse: Warehouse, tickets_df: DataFrame, run_at: datetime
) -> tuple[DataFrame, Callable[[], int]]:
    """Observe audit metrics while deduplicated tickets are written. Return the observed DataFrame and a callback.

    Invoke the callback after the write. It appends the metrics to the audit log and returns the ticket count.
    """
    observation = Observation()
    observed_df = tickets_df.observe(
        observation,
        F.count_if(F.col(TICKET_KEY).isNull()).alias("duplicate_count"),
        F.count_if(~F.col("_duration_valid")).alias("bounds_violation_count"),
        F.unix_micros(F.max("_ingested_at")).alias("latest_ingested_at"),
        F.count("*").alias("total_rows"),
    )

    def append_audit_row() -> int:
        metric_cols = (
            F.lit(value).cast("bigint").alias(name)
            for name, value in observation.get.items()
        )
        audit_df = warehouse.spark.range(1, numPartitions=1).select(
            timestamp_literal(run_at).alias("run_at"), *metric_cols
        )
        audit_log(warehouse).append(
            audit_df.withColumn(
                "latest_ingested_at", F.timestamp_micros("latest_ingested_at")
            )
        )
        log.info(
            "%(bounds_violation_count)d of %(total_rows)d tickets have an implausible duration",
            observation.get,
        )
        return observation.get["total_rows"]

    return observed_df, append_audit_row


def publish_passing_loads(
    versions_df: DataFrame, checks_table: Table, target_table: Table
) -> DataFrame:
    """Validate each load of cleaned versions independently and publish all rows of the loads that pass.

    Stores the check results in ``checks_table`` and returns them with each load's ``published_rows``.
    """
    load_col = "_ingested_at"
    report_df = with_passed_flag(
        build_quality_report(flag_duration(versions_df), per=[load_col])
    )
    checks_table.overwrite(
        report_df.select(
            load_col,
            "total_rows",
            "duplicate_count",
            "bounds_violation_count",
            "passed",
        )
    )
    results_df = checks_table.read()
    for failed_load in results_df.filter(~F.col("passed")).toLocalIterator():
        log.warning(
            "blocked the load of %s: %d null or repeated ids",
            failed_load[load_col],
            failed_load.duplicate_count,
        )

    target_table.overwrite(
        versions_df.join(results_df.filter("passed"), load_col, "left_semi").select(
            *versions_df.columns
        )
    )
    counts_df = (
        target_table.read().groupBy(load_col).agg(F.count("*").alias("published_rows"))
    )
    return results_df.join(counts_df, load_col, "left").fillna({"published_rows": 0})


def report_rejects(rejects_df: DataFrame, table: Table) -> dict[str, int]:
    """Store rejected rows for inspection, then log and return their counts by ``reason``."""
    table.overwrite(rejects_df)
    counts = dict(table.read().groupBy("reason").count().collect())
    if counts:
        log.warning("set aside in %s: %s", table.name, counts)
    return counts
