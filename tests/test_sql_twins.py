"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, settings
from ticketmill.cli import discover_queries
from ticketmill.sql_twins import get_equivalent_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

SENSITIVE_TO_BAD_KEYS = """
    weekly_run silver_first_load silver_refresh quality_audit_log quality_gate load_quality_gate
    dedup_reconciliation prepare_versions silver_change_feed ticket_version_history metric_restatement
    gold_incremental_refresh stream_silver_upsert
""".split()

SENSITIVE_TO_EMPTY_TABLES = """
    weekly_run extract_backfill extract_chunk_progress quality_audit_log dedup_reconciliation freshness_by_agency
    raw_column_profile weather_refresh silver_partitioned_publish heating_temperature_correlation resolution_cube
    hotspot_regions nearest_site_temperature stream_landing_to_gold stream_address_sessions gold_incremental_refresh
    extract_gap_repair slowest_agencies incident_clusters
""".split()


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(data_dir, get_equivalent_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_realistic_data(spark, medium_data, name):
    assert_matches_sql(spark, name, medium_data)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, awkward_data, untied_data, name
):
    # The weekly job breaks ties by landing file name, which is not available to the SQL. See test_weekly.py.
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            spark, name, untied_data if name == "weekly_run" else awkward_data
        )


@pytest.mark.parametrize("name", SENSITIVE_TO_BAD_KEYS)
def test_matches_sql_with_unparseable_ticket_ids(spark, bad_key_data, name):
    assert_matches_sql(spark, name, bad_key_data)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_TABLES)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(spark, name, empty_data)
