"""Tests for the physical plan properties that determine how the core queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests import support
from ticketmill.cli import discover_queries
from ticketmill.plans.silver import refresh_silver
from ticketmill.session import configure


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: support.get_physical_plan(
        discover_queries()[name](spark, small_data)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("prepare_versions", 0),
        ("silver_rows", 1),
        ("channel_trends", 1),
        ("agency_performance", 3),
    ],
)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["silver_rows", "ticket_version_history", "chronic_heating_addresses"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange [^\n]*\n[ +-]*WindowGroupLimit [^\n]*Partial", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("agency_performance", "created_at closed_at agency complaint_type"),
        ("dedup_reconciliation", "unique_key"),
        ("paged_source_scan", "row_id published_at created_date unique_key"),
        ("backlog_by_agency", "closed_at agency complaint_type"),
        (
            "quality_gate",
            "closed_date created_date resolution_action_updated_date unique_key _ingested_at _source_file",
        ),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan_of(name))[1]
    )
    assert sorted(scanned_columns) == sorted(columns.split())


def test_complaint_type_filter_is_pushed_down(plan_of):
    assert "EqualTo(complaint_type,HEAT/HOT WATER)" in plan_of("weather_daily_volume")


def test_extraction_time_range_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(created_date,2025-10-01)" in plan_of(
        "extract_chunk_progress"
    )


def test_configure_preserves_session_tuning_but_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("slowest_agencies", ["stored_tickets"]),
        ("backlog_by_agency", ["stored_tickets"]),
        ("channel_series", ["stored_tickets"]),
        ("paged_source_scan", ["source_records"]),
        ("landing_reconciliation", ["landing_lines", "source_records"]),
        # These two queries read from a materialized aggregate.
        ("daily_backlog", []),
        ("volume_spikes", []),
    ],
)
def test_no_table_is_scanned_twice(plan_of, name, tables):
    assert sorted(re.findall(r"/(\w+)\.parquet]", plan_of(name))) == tables


@pytest.mark.parametrize("name", ["slowest_agencies", "backlog_by_agency"])
def test_ranking_month_filter_is_pushed_down(plan_of, name):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)], ReadSchema", plan_of(name))[1]
    assert (
        "GreaterThanOrEqual(closed_at,2026-11-01" in pushed_filters
        and "LessThan(closed_at,2026-12-01" in pushed_filters
    )


def test_silver_refresh_ranks_versions_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text)
    updated_col = "resolution_action_updated_date"
    versions_df = support.bronze(spark, {}, {}, {}).withColumn(
        updated_col, counting_udf(updated_col)
    )
    refresh_silver(warehouse, versions_df, support.INGESTED_AT)
    assert read_count.value == 3
