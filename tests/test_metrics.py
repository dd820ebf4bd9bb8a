"""Tests for the gold aggregates and dashboard, using inputs small enough to verify by hand."""

from datetime import timedelta

from tests.support import (
    CREATED_AT,
    at,
    closed_after,
    day,
    collect_rows,
    table,
    tickets,
)
from ticketmill.operators import metrics
from ticketmill.reports import dashboard
from ticketmill.schema import HEATING

NOW = CREATED_AT + timedelta(hours=100, minutes=59)
FEBRUARY = at("2026-02-01")
MARCH = at("2026-03-01")


def test_backlog_is_repeated_for_each_month_in_group(spark):
    df = tickets(
        spark,
        closed_after(hours=3),
        closed_after(days=30),
        {},
        {"created_at": CREATED_AT + timedelta(hours=1)},
    )
    assert collect_rows(metrics.agency_performance(df, NOW)) == [
        ("HQB", HEATING, FEBRUARY, 1, 3.0, 3.0, 2, 99.5),
        ("HQB", HEATING, MARCH, 1, 720.0, 720.0, 2, 99.5),
    ]


def test_missing_counts_are_zero_and_missing_statistics_are_null(spark):
    df = tickets(
        spark, closed_after(hours=3) | {"agency": "DONE"}, {"agency": "WAITING"}
    )
    assert collect_rows(metrics.agency_performance(df, NOW)) == [
        ("DONE", HEATING, FEBRUARY, 1, 3.0, 3.0, 0, None),
        ("WAITING", HEATING, None, 0, None, None, 1, 100.0),
    ]


def test_null_agency_joins_to_backlog_only_when_null_safe(spark):
    df = tickets(spark, closed_after(hours=3) | {"agency": None}, {"agency": None})
    columns = ("month", "closed_count", "open_count")
    assert collect_rows(metrics.agency_performance(df, NOW), *columns) == [
        (FEBRUARY, 1, 0),
        (None, 0, 1),
    ]
    assert collect_rows(
        metrics.agency_performance(df, NOW, null_safe=True), *columns
    ) == [(FEBRUARY, 1, 1)]


def test_median_rounds_half_up_and_p90_is_discrete(spark):
    df = tickets(
        spark, *(closed_after(seconds=36 * hundredths) for hundredths in range(1, 11))
    )
    assert collect_rows(metrics.closed_stats(df, [])) == [(10, 0.06, 0.09)]


def test_invalid_durations_count_as_closed_but_are_excluded_from_response_time(spark):
    df = tickets(
        spark,
        closed_after(hours=-5),
        closed_after(hours=4),
        closed_after(hours=-1) | {"borough": "Moor"},
    )
    columns = ("borough", "closed_count", "median_response_time_hours", "open_count")
    assert collect_rows(metrics.borough_metrics(df, NOW), *columns) == [
        ("Moor", 1, None, 0),
        (None, 2, 4.0, 0),
    ]


def test_open_age_truncates_toward_zero_and_ignores_status(spark):
    df = tickets(
        spark,
        {"status": "Closed"},
        {"created_at": NOW + timedelta(minutes=119)},
        closed_after(hours=1),
    )
    assert collect_rows(
        metrics.get_open_tickets(df, NOW), "complaint_id", "open_age_hours"
    ) == [(1, 100), (2, -1)]


def test_channel_trends_keep_null_channels_and_months(spark):
    df = tickets(
        spark,
        {"intake_channel": "Web"},
        {"intake_channel": "Web"},
        {},
        {"created_at": None},
    )
    assert collect_rows(metrics.channel_trends(df)) == [
        ("Web", FEBRUARY, 2),
        (None, FEBRUARY, 1),
        (None, None, 1),
    ]


def test_weather_daily_volume_counts_only_exact_heating_matches(spark):
    weather_rows = [
        {"date": CREATED_AT.date(), "temperature_2m_mean": -2.675},
        {"date": day("2026-02-04")},
    ]
    df = tickets(
        spark,
        {},
        {"complaint_type": HEATING.lower()},
        {"created_at": MARCH},
        {"created_at": None},
    )
    volume = metrics.weather_daily_volume(
        df, table(spark, "stored_weather", weather_rows)
    )
    assert collect_rows(volume, "temperature_2m_mean", "complaint_count") == [
        (-2.68, 1),
        (None, 0),
    ]


def test_rankings_use_latest_completed_month_and_exclude_low_volume_groups(spark):
    df = tickets(
        spark,
        *[closed_after(hours=1) | {"agency": "QUICK"}] * 2,
        *[closed_after(hours=9) | {"agency": "SLOW"}] * 2,
        closed_after(hours=99) | {"agency": "RARE"},
        *[closed_after(days=60) | {"agency": "THIS_MONTH"}] * 2,
        {"agency": "QUICK"},
    )
    as_of = at("2026-04-20")
    performance = metrics.agency_performance(df, as_of)
    month = dashboard.latest_completed_month(performance, "month", as_of)
    slowest = dashboard.slowest_agencies(performance, month, min_closed=2)
    assert collect_rows(slowest, "rank_no", "agency", "month") == [
        (1, "SLOW", FEBRUARY),
        (2, "QUICK", FEBRUARY),
    ]
    assert collect_rows(dashboard.backlog_by_agency(performance, month, 2)) == [
        ("QUICK", 1, 1, 1),
        ("SLOW", 1, 0, 2),
    ]
