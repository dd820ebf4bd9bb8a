"""Tests for gold table publishing, catalog comments and incremental refresh."""

from datetime import timedelta

import pytest

from tests.support import (
    CREATED_AT,
    PowerCut,
    at,
    bronze,
    closed_after,
    inject_failure_once,
    collect_rows,
    tickets,
)
from ticketmill.operators import metrics
from ticketmill.plans import gold
from ticketmill.plans.incremental import apply_increment
from ticketmill.plans.queries import gold_data_dictionary
from ticketmill.schema import TEMPERATURE_COLUMNS
from ticketmill.storage.shards import ShardingScheme
from ticketmill.storage.tables import Table

NOW = CREATED_AT + timedelta(hours=500)
UPDATED_FIELD = "resolution_action_updated_date"


def test_stale_backlog_row_is_retained_unless_drop_stale_is_set(spark, warehouse):
    def publish(ticket, drop_stale):
        df = metrics.agency_performance(tickets(spark, ticket), NOW)
        return collect_rows(
            gold.AGENCY_PERFORMANCE.publish(warehouse, df, drop_stale).read(),
            "month",
            "open_count",
        )

    assert publish({}, drop_stale=False) == [(None, 1)]
    assert publish(closed_after(hours=1), drop_stale=False) == [
        (at("2026-02-01"), 0),
        (None, 1),
    ]
    assert publish(closed_after(hours=1), drop_stale=True) == [(at("2026-02-01"), 0)]


def test_publish_restores_table_and_column_comments(spark, warehouse):
    df = metrics.channel_trends(tickets(spark, {}))
    description = gold.CHANNEL_TRENDS.description
    name = gold.CHANNEL_TRENDS.publish(warehouse, df).name
    spark.sql(f"COMMENT ON TABLE {name} IS NULL")
    spark.sql(f"ALTER TABLE {name} ALTER COLUMN month COMMENT 'scribbled over'")
    gold.CHANNEL_TRENDS.publish(warehouse, df)
    assert spark.catalog.getTable(name).description == description.table
    assert {
        column.name: column.description for column in spark.catalog.listColumns(name)
    } == description.columns


def find_reconciliation_mismatches(warehouse, current_df, *published_dfs):
    weather_df = warehouse.spark.sql("SELECT DATE '2026-02-03', 1d, 0d, 0.5d").toDF(
        "date", *TEMPERATURE_COLUMNS
    )
    for df in published_dfs:
        gold.AGENCY_PERFORMANCE.publish(warehouse, metrics.agency_performance(df, NOW))
        gold.BOROUGH_METRICS.publish(warehouse, metrics.borough_metrics(df, NOW))
        gold.CHANNEL_TRENDS.publish(warehouse, metrics.channel_trends(df))
        gold.WEATHER_DATE.publish(
            warehouse, metrics.weather_daily_volume(df, weather_df)
        )
    results = collect_rows(gold.reconcile_gold(warehouse, current_df))
    assert len(results) == 6
    return [row[:-1] for row in results if not row[-1]]


def test_reconciliation_finds_stale_backlog_row(spark, warehouse):
    current_df = tickets(spark, closed_after(hours=1), {}, {})
    assert find_reconciliation_mismatches(
        warehouse, current_df, tickets(spark, {}), current_df
    ) == [
        ("gold_agency_performance", "closed_count", 1, 1, 1, 0, 0),
        ("gold_agency_performance", "open_count", 3, 2, 1, 0, 0),
    ]


def test_reconciliation_finds_mismatches_when_totals_match(spark, warehouse):
    published_df, current_df = (
        tickets(spark, *({"intake_channel": name} for name in names))
        for names in ("AABC", "ABBD")
    )
    assert find_reconciliation_mismatches(warehouse, current_df, published_df) == [
        ("gold_channel_trends", "complaint_count", 4, 4, 1, 1, 2)
    ]


def test_data_dictionary_describes_every_gold_column(spark, small_data):
    tables = (
        gold.AGENCY_PERFORMANCE,
        gold.BOROUGH_METRICS,
        gold.CHANNEL_TRENDS,
        gold.WEATHER_DATE,
    )
    expected = [
        (table.name, column, position, table.description.table, comment)
        for table in tables
        for position, (column, comment) in enumerate(
            table.description.columns.items(), start=1
        )
    ]
    assert len(expected) == 23
    assert collect_rows(gold_data_dictionary(spark, small_data)) == sorted(expected)


def test_incremental_refresh_recomputes_only_affected_groups(
    spark, warehouse, monkeypatch
):
    sharding = ShardingScheme(span=2, count=4)
    initial_rows = (
        {"agency": agency, UPDATED_FIELD: "2026-02-05T00:00:00"}
        for agency in ("LEFT", "QUIET", "ECHO", "ENTERED")
    )
    apply_increment(warehouse, bronze(spark, *initial_rows), NOW, sharding)
    increment_df = bronze(
        spark,
        {"unique_key": "1", "agency": "ENTERED", UPDATED_FIELD: "2026-02-06T00:00:00"},
        {"unique_key": "3", "agency": "OUTDATED", UPDATED_FIELD: "2026-02-04T00:00:00"},
        {"unique_key": "9", "agency": "NEW"},
    )

    monkeypatch.setattr(
        Table, "overwrite_partitions", inject_failure_once(Table.overwrite_partitions)
    )
    with pytest.raises(PowerCut):
        apply_increment(warehouse, increment_df, NOW, sharding)

    # The open age shows the as-of time at which each (agency, complaint type) group was last computed.
    for hours_later in (1, 2):
        table = apply_increment(
            warehouse, increment_df, NOW + timedelta(hours=hours_later), sharding
        )
        assert collect_rows(
            table.read(), "agency", "open_count", "median_open_age_hours"
        ) == [
            ("ECHO", 1, 500),
            ("ENTERED", 2, 501),
            ("NEW", 1, 501),
            ("QUIET", 1, 500),
        ]
