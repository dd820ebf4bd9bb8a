"""Entry points that run the data quality checks against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.dataset import (
    BACKFILL_SCAN,
    REPORT_AS_OF,
    load_bronze,
    load_table,
    load_tickets,
    load_ticket_service,
)
from ticketmill.operators.cleaning import (
    select_audit_columns,
    clean_versions,
    flag_duration,
)
from ticketmill.operators.sampling import stratified_sample
from ticketmill.quality import checks, gates, landed, profiling
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.warehouse import Warehouse

AUDIT_SAMPLE_SEED = 2026


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate bronze rows by ticket key."""
    return checks.duplicate_count(clean_versions(load_bronze(spark, data_dir)))


def dedup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows that deduplication removes from bronze."""
    return checks.dedup_reconciliation(clean_versions(load_bronze(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, bounds violations, freshness and row count for bronze before deduplication."""
    return checks.build_quality_report(
        flag_duration(clean_versions(load_bronze(spark, data_dir)))
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the silver quality gate, returning its metrics and whether bronze would pass."""
    return checks.with_passed_flag(
        checks.build_quality_report(select_audit_columns(load_bronze(spark, data_dir)))
    )


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw load, publish those without null or repeated ids, and return every load's verdict."""
    warehouse = Warehouse.scratch(spark, "loads")
    versions = clean_versions(load_bronze(spark, data_dir))
    return gates.publish_passing_loads(
        versions, warehouse.table("load_checks"), warehouse.table("published_loads")
    )


def bounds_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose resolution time is out of bounds."""
    return checks.find_bounds_violations(load_tickets(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket table's latest ingestion time and row count."""
    return checks.compute_freshness(load_tickets(spark, data_dir))


def freshness_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness overall and per agency, flagging feeds that missed the weekly load."""
    return checks.freshness_by_agency(load_tickets(spark, data_dir), REPORT_AS_OF)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed lines into accepted and quarantine tables, and return counts per file."""
    warehouse = Warehouse.scratch(spark, "landed")
    lines = load_table(spark, data_dir, "landing_lines")
    return landed.quarantine_lines(
        lines, warehouse.table("accepted_records"), warehouse.table("quarantined_lines")
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and value types in the landed JSON, flagging those that bronze would drop."""
    return landed.detect_schema_drift(load_table(spark, data_dir, "landing_lines"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed row counts with the source service and count missing keys, per creation date."""
    expected = load_ticket_service(spark, data_dir).matching(BACKFILL_SCAN)
    return landed.reconcile_days(expected, load_table(spark, data_dir, "landing_lines"))


def source_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that differ between the landing directory and the source service."""
    return landed.detect_source_drift(
        load_ticket_service(spark, data_dir).records,
        load_table(spark, data_dir, "landing_lines"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, placeholders, irregular whitespace, cardinality and length for all 44 raw fields."""
    return profiling.profile_columns(load_bronze(spark, data_dir))


def load_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per load and cleaned column, flagging sudden increases (e.g. after a format change)."""
    return profiling.detect_load_drift(clean_versions(load_bronze(spark, data_dir)))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category spelling variants that remain after cleaning and split one gold group into several."""
    return profiling.find_spelling_variants(load_tickets(spark, data_dir))


def status_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each agency's raw status is inconsistent with the closing time."""
    return profiling.compute_status_reliability(load_bronze(spark, data_dir))


def instant_closure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tickets that are created already resolved, which distorts response times."""
    return profiling.find_instant_closures(load_tickets(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of tickets, stratified by agency, for manual review."""
    tickets = load_tickets(spark, data_dir).select(
        TICKET_KEY, "agency", "complaint_type", "created_at", "closed_at"
    )
    return stratified_sample(
        tickets, ["agency"], TICKET_KEY, one_in=100, seed=AUDIT_SAMPLE_SEED
    )
