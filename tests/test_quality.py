"""Tests for the data quality checks, the quality gates and their output tables. The invalid lines are synthetic."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INGESTED_AT,
    at,
    bronze,
    closed_after,
    collect_rows,
    table,
    tickets,
)
from ticketmill.operators.cleaning import clean_versions, flag_duration
from ticketmill.plans.silver import SILVER, refresh_silver
from ticketmill.quality import checks
from ticketmill.quality.gates import QualityGateError, audit_log, publish_passing_loads
from ticketmill.quality.landed import quarantine_lines, detect_schema_drift
from ticketmill.quality.profiling import detect_load_drift
from ticketmill.schema import SERVICE_FIELDS

LATER = at("2026-02-16T08:00")
PATH = "ingest_date=2026-02-09/page.json.gz"


def lines(spark, *texts):
    rows = [
        {"file_path": PATH, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
    return table(spark, "landing_lines", rows)


def test_quality_report_has_all_four_metrics(spark):
    df = tickets(
        spark, {}, {"complaint_id": 1, "_ingested_at": LATER}, closed_after(hours=-1)
    )
    assert collect_rows(checks.build_quality_report(flag_duration(df))) == [
        (1, 1, LATER, 3)
    ]
    assert collect_rows(checks.compute_freshness(df)) == [(LATER, 3)]


def test_single_null_id_is_not_a_duplicate_but_fails_gate(spark):
    df = flag_duration(tickets(spark, {}, {"complaint_id": None}))
    assert collect_rows(checks.duplicate_count(df)) == [(0,)]
    assert collect_rows(
        checks.with_passed_flag(checks.build_quality_report(df)),
        "duplicate_count",
        "passed",
    ) == [(1, False)]


def test_failed_gate_writes_no_tables(spark, warehouse):
    with pytest.raises(QualityGateError, match="null or repeated"):
        refresh_silver(
            warehouse, bronze(spark, {}, {"unique_key": "none"}), INGESTED_AT
        )
    assert not warehouse.table(SILVER).exists()
    assert not audit_log(warehouse).exists()


def test_each_run_appends_one_audit_row_and_bounds_violations_pass(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "ticketmill")
    versions = [{"unique_key": "1", "closed_date": "1999-01-01T00:00:00"}] * 3
    refresh_silver(warehouse, bronze(spark, *versions), INGESTED_AT)
    silver = refresh_silver(
        warehouse, bronze(spark, *versions, {"_ingested_at": LATER}), LATER
    )
    assert collect_rows(audit_log(warehouse).read()) == [
        (INGESTED_AT, 0, 1, INGESTED_AT, 1),
        (LATER, 0, 1, LATER, 2),
    ]
    assert collect_rows(silver.read(), "complaint_id", "_duration_valid") == [
        (1, False),
        (4, True),
    ]
    assert "deduplication left 2 of 4 rows" in caplog.text


def test_rejected_load_is_reported_and_not_published(spark, warehouse, caplog):
    duplicates = [{"unique_key": "9", "_ingested_at": LATER}] * 2
    versions_df = clean_versions(
        bronze(spark, {}, {}, {"_ingested_at": LATER}, *duplicates)
    )
    gate_results_df = publish_passing_loads(
        versions_df, warehouse.table("checks"), warehouse.table("published")
    )
    assert collect_rows(
        gate_results_df, "_ingested_at", "passed", "published_rows"
    ) == [(INGESTED_AT, True, 2), (LATER, False, 0)]
    assert collect_rows(warehouse.table("published").read(), "complaint_id") == [
        (1,),
        (2,),
    ]
    assert "1 null or repeated ids" in caplog.text


def test_routes_invalid_lines_to_quarantine_and_valid_lines_to_raw_table(
    spark, warehouse
):
    accepted = warehouse.table("accepted")
    quarantine = warehouse.table("quarantine")
    landing_df = lines(
        spark,
        '{"unique_key": 5, "new": 1}',
        " ",
        '{"unique_key": "5"',
        '{"unique_key": "five"}',
    )
    assert collect_rows(quarantine_lines(landing_df, accepted, quarantine)) == [
        (PATH, 4, 1, 1, 1, 1, 3)
    ]
    assert tuple(accepted.read().columns) == SERVICE_FIELDS
    assert collect_rows(accepted.read(), "unique_key") == [("5",)]
    assert collect_rows(quarantine.read()) == [
        (PATH, 3, '{"unique_key": "5"', "malformed"),
        (PATH, 4, '{"unique_key": "five"}', "bad_key"),
    ]


def test_quarantine_reads_each_line_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    landing_df = lines(spark, '{"unique_key": 5}', " ", "{").withColumn(
        "line_text", counting_udf("line_text")
    )
    quarantine_lines(
        landing_df, warehouse.table("accepted"), warehouse.table("quarantine")
    ).collect()
    assert read_count.value == 3


def test_load_drift_flags_new_timestamp_format_but_not_single_null(spark):
    baseline = {"agency": "HQB"}
    reformatted = baseline | {
        "_ingested_at": LATER,
        "created_date": "02/03/2026 09:00:00 AM",
    }
    versions_df = clean_versions(
        bronze(
            spark, *[baseline] * 30, *[reformatted] * 29, reformatted | {"agency": None}
        )
    )
    drifted_df = detect_load_drift(versions_df).filter("drifted").drop("drifted")
    assert collect_rows(drifted_df) == [(LATER, "created_at", 30, 30, 0.0)]


def test_schema_drift_counts_duplicate_field_once_using_last_value(spark):
    drift_df = detect_schema_drift(
        lines(spark, '{"city": 1, "city": "Elm", "Photos": [], "gone": null}')
    )
    assert collect_rows(
        drift_df, "field_name", "json_type", "line_count", "in_schema"
    ) == [
        ("Photos", "array", 1, False),
        ("city", "string", 1, True),
        ("gone", "null", 1, False),
    ]
