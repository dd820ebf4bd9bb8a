"""Check the reports against hand-computed results on small synthetic inputs covering nulls, ties and boundaries."""

import json
import math
from datetime import timedelta

import pytest

from tests.awkward import write_data_dir
from tests.support import CREATED_AT, INGESTED_AT, at, closed_after, day, collect_rows
from ticketmill.dataset import REPORT_AS_OF
from ticketmill.reports import queries
from ticketmill.schema import HEATING

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
FEBRUARY_START = at("2026-02-01")
UPDATED_FIELD = "resolution_action_updated_date"


@pytest.fixture
def report(spark, tmp_path):
    """Run a query over typed ``tickets``, raw ``versions`` and daily mean temperatures starting on the ``CREATED_AT`` date."""

    def run_report(query, tickets=(), versions=(), means=(), **tables):
        common = {
            "complaint_type": HEATING,
            "status": "Open",
            "_ingested_at": INGESTED_AT,
            "_source_file": "page.json.gz",
        }
        ticket_defaults = common | {"created_at": CREATED_AT}
        bronze_defaults = common | {"created_date": CREATED_AT.isoformat()}
        daily_means = (
            mean if isinstance(mean, tuple) else (offset, mean)
            for offset, mean in enumerate(means)
        )
        tables |= {
            "stored_tickets": [
                ticket_defaults | {"complaint_id": ticket_id} | overrides
                for ticket_id, overrides in enumerate(tickets, 1)
            ],
            "bronze_complaints": [
                bronze_defaults | {"unique_key": str(ticket_id)} | overrides
                for ticket_id, overrides in enumerate(versions, 1)
            ],
            "stored_weather": [
                {"date": date_at_offset(offset), "temperature_2m_mean": mean}
                for offset, mean in daily_means
            ],
        }
        rows = collect_rows(query(spark, write_data_dir(tmp_path, tables)))
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_report


def date_at_offset(offset):
    return CREATED_AT.date() + offset * DAY


def make_tickets_on_days(*offsets, **overrides):
    return [
        {"created_at": CREATED_AT + offset * DAY, **overrides} for offset in offsets
    ]


def make_tickets_with_durations(*hours, **overrides):
    return [closed_after(hours=duration) | overrides for duration in hours]


def placed(latitude, longitude, count=1, **overrides):
    return [
        {"latitude": str(latitude), "longitude": str(longitude), **overrides}
    ] * count


@pytest.mark.parametrize(
    ("tickets", "means"),
    [
        ([], [1, 2, 3]),
        (make_tickets_on_days(0, 0, 2), [0.1, 0.1, 0.1]),
        (make_tickets_on_days(0), [5]),
        (make_tickets_on_days(0), []),
    ],
)
def test_correlation_is_null_without_variance(report, tickets, means):
    expected = [(lag, max(len(means) - lag, 0), None) for lag in range(8)]
    assert (
        report(queries.heating_temperature_correlation, tickets, means=means)
        == expected
    )


def test_correlation_pairs_calendar_days_and_skips_null_means(report):
    rows = report(
        queries.heating_temperature_correlation,
        make_tickets_on_days(1, 2, 2, 3, 3, 3),
        means=[3, 2, 1, None, (9, 3)],
    )
    assert rows[:4] == [(0, 4, -1), (1, 3, -1), (2, 2, -1), (3, 1, None)]


def test_chronic_addresses_rank_by_days_then_tickets_then_name(report):
    tickets = [
        *make_tickets_on_days(0, 1, incident_address="z"),
        *make_tickets_on_days(0, 0, 0, incident_address="y"),
        {},
    ]
    tickets += [
        {"incident_address": "a"},
        *make_tickets_with_durations(1, incident_address="B"),
    ]
    tickets += [{"incident_address": "A", "created_at": None}]
    tickets += [
        {"borough": "Moor", "incident_address": f"{number:02d}"} for number in range(21)
    ]
    rows = report(queries.chronic_heating_addresses, tickets)
    assert rows[19:] == [
        ("Moor", 20, "19", 1, 1, 1),
        (None, 1, "z", 2, 2, 2),
        (None, 2, "y", 1, 3, 3),
        (None, 3, "B", 1, 1, 0),
        (None, 4, "a", 1, 1, 1),
    ]


def test_temperature_bands_round_down_and_count_days_without_tickets(report):
    tickets = [
        *make_tickets_with_durations(1, 1.01, -1),
        {"complaint_type": HEATING.lower()},
        *make_tickets_on_days(4),
    ]
    assert report(
        queries.heating_by_temperature_band, tickets, means=[-0.1, -5, 0, 5, None]
    ) == [
        (-5, 2, 3, 1.5, 1.01),
        (0, 1, 0, 0, None),
        (5, 1, 0, 0, None),
    ]


def test_cold_spell_requires_three_consecutive_days_below_zero(report):
    means = [-1, -4, -2, 0, -1, -1, None, -1, -1, (10, -1), (11, -3), (12, -1)]
    spell_end = at("2026-02-06")
    tickets = [
        {"closed_at": spell_end - TICK},
        {"closed_at": spell_end},
        *make_tickets_on_days(2, 3),
    ]
    assert report(queries.cold_spell_response, tickets, means=means) == [
        (date_at_offset(0), date_at_offset(2), 3, -4, 3, 2, 2),
        (date_at_offset(10), date_at_offset(12), 3, -3, 0, 0, 0),
    ]


def test_demand_is_regressed_on_heating_degree_days(report):
    tickets = [
        *make_tickets_on_days(0, 1, 2, 2, 2, borough="Moor"),
        *make_tickets_on_days(30),
    ]
    assert report(
        queries.heating_demand_regression, tickets, means=[25, 18, 14, None]
    ) == [
        ("Moor", 3, 1, 0.5, 1),
        (None, 3, 0, 0, None),
    ]
    assert report(
        queries.heating_demand_regression, make_tickets_on_days(0), means=[25, 18]
    ) == [(None, 2, None, None, None)]


def test_resolution_cube_rounds_half_up_and_computes_exact_percentiles(report):
    tickets = [
        *make_tickets_with_durations(*range(1, 11), agency="A", borough="Moor"),
        {},
    ]
    tickets += [closed_after(seconds=seconds) for seconds in (18, -1, 157_788_001)]
    assert report(queries.resolution_cube, tickets) == [
        ("agency", "A", None, 10, 5.5, 9, 10),
        ("agency", None, None, 1, 0.01, 0.01, 0.01),
        ("agency_borough", "A", "Moor", 10, 5.5, 9, 10),
        ("agency_borough", None, None, 1, 0.01, 0.01, 0.01),
        ("all", None, None, 11, 5, 9, 10),
        ("borough", None, "Moor", 10, 5.5, 9, 10),
        ("borough", None, None, 1, 0.01, 0.01, 0.01),
    ]


def test_rolling_median_spans_three_calendar_months(report):
    hours_by_month = {
        at("2026-01-01"): [1, 2, 3],
        FEBRUARY_START: [10],
        at("2026-04-01"): [20],
    }
    tickets = [
        {"created_at": month - hours * HOUR, "closed_at": month}
        for month in hours_by_month
        for hours in hours_by_month[month]
    ]
    assert report(queries.agency_rolling_trend, tickets) == [
        (None, at("2026-01-01"), 3, 2, None, 2),
        (None, FEBRUARY_START, 1, 10, 2, 2.5),
        (None, at("2026-04-01"), 1, 20, None, 15),
    ]


def test_equity_index_uses_unrounded_complaint_type_median(report):
    tickets = [
        *make_tickets_with_durations(1, borough="Moor"),
        *make_tickets_with_durations(1.01),
        *make_tickets_with_durations(5, 5, 9, borough="Moor", complaint_type=None),
    ]
    assert report(queries.borough_equity_index, tickets) == [
        ("Moor", 4, 1, 1, 0.25),
        (None, 1, 1, 0, 1),
    ]


def test_cohort_horizon_upper_bounds_are_inclusive(report):
    tickets = [
        *make_tickets_with_durations(24, -1),
        {"closed_at": CREATED_AT + DAY + TICK},
        {"status": "Closed"},
    ]
    tickets += [
        {"created_at": REPORT_AS_OF - DAY},
        {"created_at": REPORT_AS_OF - DAY + TICK},
        {"created_at": None},
    ]
    assert report(queries.cohort_closure_rates, tickets) == [
        (None, FEBRUARY_START, 1, 3, 1, 1 / 3),
        (None, FEBRUARY_START, 7, 3, 2, 2 / 3),
        (None, FEBRUARY_START, 30, 3, 2, 2 / 3),
        (None, at("2026-12-01"), 1, 1, 0, 0),
    ]


def test_each_ticket_with_due_date_has_one_compliance_category(report):
    due_date = "2026-02-04T00:00:00"
    closed_dates = ["2026-01-01T00:00:00", due_date, f"{due_date}.001", None]
    versions = [
        {"due_date": due_date, "closed_date": closed_date}
        for closed_date in closed_dates
    ]
    versions += [
        {"due_date": REPORT_AS_OF.isoformat(), "agency": "A"},
        {"due_date": "soon"},
        {},
    ]
    assert report(queries.due_date_compliance, versions=versions) == [
        ("A", HEATING, 0, 0, 0, 0, 1, None),
        (None, HEATING, 1, 1, 1, 1, 0, 1 / 3),
    ]


def test_survival_censors_at_report_time_and_can_reach_zero(report):
    censored = {"created_at": REPORT_AS_OF - DAY, "closed_at": REPORT_AS_OF + TICK}
    tickets = [
        *make_tickets_with_durations(23.9, 24, 72, -1),
        censored,
        {"created_at": REPORT_AS_OF + TICK},
    ]
    expected = [(None, 0, 4, 1, 0.75), (None, 1, 3, 1, 0.5), (None, 3, 1, 1, 0)]
    assert report(queries.resolution_survival, tickets) == expected


def test_daily_backlog_includes_tickets_created_before_window(report):
    tickets = [
        {"created_at": at("2025-09-01"), "closed_at": at("2025-10-03")},
        {"created_at": at("2025-10-02")},
    ]
    tickets += [
        *make_tickets_with_durations(-1, agency="Invalid"),
        {"created_at": None, "agency": "Undated"},
    ]
    rows = report(queries.daily_backlog, tickets)
    assert [row[2:] for row in rows[:4]] == [(0, 0, 1), (1, 0, 2), (0, 1, 1), (0, 0, 1)]
    assert (len(rows), rows[-1]) == (440, (None, day("2026-12-14"), 0, 0, 1))


def test_age_band_upper_bounds_are_exclusive(report):
    ages = [
        -5 * HOUR,
        168 * HOUR - TICK,
        168 * HOUR,
        168 * HOUR,
        720 * HOUR,
        2160 * HOUR,
    ]
    tickets = [
        *({"created_at": REPORT_AS_OF - age} for age in ages),
        *[{"created_at": None}] * 2,
        *make_tickets_with_durations(1),
    ]
    assert report(queries.backlog_age_bands, tickets) == [
        (None, "month", 2, 0.25, 3),
        (None, "older", 1, 0.125, 6),
        (None, "quarter", 1, 0.125, 5),
        (None, "unknown", 2, 0.25, 7),
        (None, "week", 2, 0.25, 2),
    ]


def test_spike_must_exceed_three_times_full_window_baseline(report):
    tickets = [
        *make_tickets_on_days(*range(28), 28, 28, 28),
        *make_tickets_on_days(*range(1, 28), 28, 28, 28, complaint_type=None),
    ]
    tickets += make_tickets_on_days(27, 27, 27, 60, 60, complaint_type="Early Or Few")
    assert report(queries.volume_spikes, tickets) == [
        (None, date_at_offset(28), 3, 27 / 28)
    ]


def test_agency_type_pair_with_null_key_is_counted_but_adds_no_backlog(report):
    tickets = [
        *make_tickets_with_durations(*[-1] * 10, agency="A"),
        *make_tickets_with_durations(*[1] * 9, agency="B"),
        *make_tickets_with_durations(*[1] * 10),
    ]
    tickets += [
        {"agency": "A", "created_at": None},
        {"agency": "B"},
        {},
        {"closed_at": at("2026-12-01")},
    ]
    assert report(queries.backlog_by_agency, tickets) == [
        ("A", 1, 1, 1),
        (None, 1, 0, 2),
    ]


def test_coordinates_fall_back_from_fields_to_location_json(report):
    point = json.dumps({"coordinates": [-74, 40.5]})
    versions = [
        *placed(" -90 ", 180, location=point, community_board=" 07  EAST  MOOR "),
        *placed(0, 0.0, location=point, community_board="0 Unspecified"),
        *placed(
            "4e1",
            1,
            location='{"coordinates": ["-74", 40]}',
            community_board="123 moor",
        ),
        *placed(90.1, 1, community_board="9"),
    ]
    assert report(queries.location_recovery, versions=versions) == [
        (1, -90, 180, "fields", 7, "East Moor"),
        (2, 40.5, -74, "location", None, None),
        (3, None, None, "none", None, "Moor"),
        (4, None, None, "none", 9, None),
    ]


def test_grid_cells_round_down_and_break_ties_by_code_point(report):
    versions = [
        *placed(0.004, -0.001, complaint_type="a", closed_date="2026-02-03T11:00:00")
    ]
    versions += [
        *placed(0.001, -0.005, complaint_type="Z"),
        *placed(0.001, -0.001, 2, complaint_type=None),
    ]
    versions += placed(0.005, 0, complaint_type=None)
    assert report(queries.grid_cell_metrics, versions=versions) == [
        (0, -1, 4, 3, 2, "Z"),
        (1, 0, 1, 1, None, None),
    ]


def test_hotspot_cells_connect_diagonally_and_exceed_mean(report):
    cell_counts = {
        (0, 1): 3,
        (1, 0): 3,
        (2, 0): 2,
        (3, 0): 3,
        (9, 1): 1,
        (9, 3): 1,
        (9, 5): 1,
    }
    versions = [
        version
        for (y, x), count in cell_counts.items()
        for version in placed((y + 0.5) / 500, (x + 0.5) / 500, count)
    ]
    assert report(queries.hotspot_regions, versions=versions) == [
        (0, 1, 3, 0, 1, 2, 6),
        (1, 0, 3, 0, 1, 2, 6),
        (3, 0, 3, 3, 0, 1, 3),
    ]


def test_selects_nearest_reading_and_breaks_ties_by_latest_request(report):
    sites = {
        1: (10, INGESTED_AT, None),
        2: (11, INGESTED_AT + DAY, 2),
        3: (11, INGESTED_AT + DAY, 3),
        4: (11, INGESTED_AT, 4),
    }
    request_defaults = {
        "longitude": 0,
        "start_date": date_at_offset(0),
        "end_date": date_at_offset(0),
    }
    requests, responses = [], []
    for request_id, (latitude, requested_at, mean) in sites.items():
        body = json.dumps(
            {"daily": {"time": [str(date_at_offset(0))], "temperature_2m_mean": [mean]}}
        )
        requests.append(
            request_defaults
            | {
                "request_id": request_id,
                "latitude": latitude,
                "requested_at": requested_at,
            }
        )
        responses.append(
            {"request_id": request_id, "attempt": 1, "http_status": 200, "body": body}
        )
    versions = [*placed(10, 0), *placed(10, 0, created_date="2026-02-04T00:00:00"), {}]
    assert report(
        queries.nearest_site_temperature,
        versions=versions,
        weather_requests=requests,
        weather_replies=responses,
    ) == [
        (1, date_at_offset(0), 3, 6371 * math.radians(1), 3),
        (2, date_at_offset(1), None, None, None),
    ]


def test_change_feed_lists_changed_columns_and_flags_stale_updates(report):
    tickets = [
        {},
        {"last_updated_at": CREATED_AT, "city": "Ford"},
        {"last_updated_at": CREATED_AT},
        {"complaint_id": 9},
    ]
    versions = [{}, {}, {UPDATED_FIELD: "2026-02-05T00:00:00"}, {}]
    assert report(queries.silver_change_feed, tickets, versions) == [
        (2, "update", "last_updated_at,city", True),
        (3, "update", "last_updated_at", False),
        (4, "insert", None, False),
    ]


def make_ticket_versions(*states):
    return [
        {
            "unique_key": "1",
            "_ingested_at": INGESTED_AT + load_index * DAY,
            "agency": agency,
            UPDATED_FIELD: f"2026-02-0{updated_day}T00:00:00",
        }
        for load_index, (agency, updated_day) in enumerate(states)
    ]


def test_duplicate_and_stale_versions_do_not_start_validity_period(report):
    versions = make_ticket_versions(
        ("A", 4), ("A", 5), ("LATE", 3), (None, 6), ("A", 7), (None, 8)
    )
    assert [
        (*row[1:3], *row[6:])
        for row in report(queries.ticket_version_history, versions=versions * 2)
    ] == [
        (1, "A", INGESTED_AT, INGESTED_AT + 3 * DAY),
        (2, None, INGESTED_AT + 3 * DAY, INGESTED_AT + 4 * DAY),
        (3, "A", INGESTED_AT + 4 * DAY, INGESTED_AT + 5 * DAY),
        (4, None, INGESTED_AT + 5 * DAY, None),
    ]
    assert report(queries.lifecycle_transitions, versions=versions) == [
        ("A", "Open", None, "Open", 2, 1, 48),
        (None, "Open", "A", "Open", 1, 1, 24),
    ]


@pytest.mark.parametrize(
    ("earlier_agency", "counts"), [("\tA\n", (1, 0)), ("B", (0, 1))]
)
def test_agency_handoff_ignores_whitespace_differences(report, earlier_agency, counts):
    first, last = make_ticket_versions((earlier_agency, 4), ("A", 5))
    (row,) = report(
        queries.agency_handoff_cost,
        versions=[first, last | {"closed_date": "2026-02-03T10:00:00"}],
    )
    assert row[:3] == ("A", *counts)


def test_load_at_publication_time_counts_as_restatement(report):
    published_at = queries.MIDYEAR_PUBLICATION
    versions = [
        {
            "unique_key": "1",
            "closed_date": "2026-02-03T10:00:00",
            "_ingested_at": published_at - TICK,
        },
        {
            "unique_key": "1",
            "closed_date": "2026-01-03T10:00:00",
            "_ingested_at": published_at,
        },
        {"closed_date": published_at.isoformat()},
    ]
    assert report(queries.metric_restatement, versions=versions) == [
        (None, at("2026-01-01"), 0, 1, None, None),
        (None, FEBRUARY_START, 1, 0, 1, None),
    ]
