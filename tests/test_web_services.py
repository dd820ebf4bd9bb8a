"""Offline tests for the HTTP clients. All URLs and responses are fake."""

import json
from http.client import IncompleteRead, RemoteDisconnected
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import at, day, collect_rows, table
from ticketmill.plans.extract import ExtractOptions, extract
from ticketmill.plans.weather import (
    FAILED_REQUESTS,
    WEATHER,
    WeatherUnavailableError,
    fetch_site_weather,
    refresh_weather,
)
from ticketmill.sources import web
from ticketmill.sources.paging import read_pages
from ticketmill.sources.retry import RetryPolicy, ServiceError
from ticketmill.sources.tickets import IncrementalScan, WebTicketService
from ticketmill.sources.weather import (
    Site,
    WebWeatherArchive,
    explode_payloads,
    rejected_replies,
)
from ticketmill.workers import pickle_module_by_value

START = at("2026-01-01T18:00")
CLOCK = at("2026-01-02T08:00")
ONE_RETRY = RetryPolicy(waits=(0,))


def client(get, connections=2):
    pickle_module_by_value(__name__)
    return web.WebClient(timeout=7, connections=connections, throttle_pause=0, get=get)


def three_tickets_a_day(url, timeout):
    query = dict(parse_qsl(urlsplit(url).query))
    record = {
        "created_date": query["$where"].split("'")[3],
        "asked": query,
        "timeout": timeout,
    }
    return 200, json.dumps(
        ([record] * 3)[int(query["$offset"]) :][: int(query["$limit"])], indent=2
    )


def weather_by_latitude(url, _timeout):
    query = dict(parse_qsl(urlsplit(url).query))
    daily = {"time": [query["start_date"], query["end_date"]]} | dict.fromkeys(
        query["daily"].split(","), [1.5, None]
    )
    failures = {
        "1.0": (429, "slow down"),
        "2.0": (400, "no such place"),
        "3.0": (200, '{"daily": {"ti'),
    }
    return failures.get(query["latitude"], (200, json.dumps({"daily": daily})))


def make_response(status, body="", location=None):
    return SimpleNamespace(
        status=status, read=body.encode, getheader=lambda _name: location
    )


@pytest.fixture
def wire(monkeypatch):
    """Mock the network. Each request consumes the next item in ``outcomes``, and calls are recorded in ``events``."""
    network = SimpleNamespace(outcomes=[], events=[])

    class FakeConnection:
        def __init__(self, host, timeout):
            network.events.append(f"connect {host} {timeout}")

        def set_tunnel(self, host):
            network.events.append(f"tunnel {host}")

        def request(self, method, path):
            network.events.append(f"{method} {path}")

        def getresponse(self):
            if isinstance(outcome := network.outcomes.pop(0), Exception):
                raise outcome
            return outcome

        def close(self):
            network.events.append("close")

    monkeypatch.setattr(web, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(web, "getproxies", dict)
    return network


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (make_response(200, "[°]"), (200, "[°]")),
        (make_response(503, "busy"), (503, "busy")),
        (TimeoutError(), (None, None)),
        (ConnectionResetError(), (None, None)),
        (IncompleteRead(b"["), (None, None)),
    ],
)
def test_get_distinguishes_responses_from_connection_errors(wire, outcome, expected):
    wire.outcomes = [outcome]
    assert web.ConnectionPool().get("https://tickets.invalid", 7) == expected
    assert wire.events[:2] == ["connect tickets.invalid 7", "GET /"]


def test_connection_is_reused_across_redirects_until_server_disconnects(wire):
    wire.outcomes = [
        make_response(301, location="/new?a=1"),
        make_response(200, "1"),
        RemoteDisconnected(),
        make_response(200, "2"),
    ]
    pool = web.ConnectionPool()
    assert [pool.get(f"https://tickets.invalid/{page}", 7) for page in "ab"] == [
        (200, "1"),
        (200, "2"),
    ]
    connect_event = "connect tickets.invalid 7"
    assert wire.events == [
        connect_event,
        "GET /a",
        "GET /new?a=1",
        "GET /b",
        "close",
        connect_event,
        "GET /b",
    ]


def test_https_request_tunnels_through_proxy(wire, monkeypatch):
    monkeypatch.setattr(
        web, "getproxies", lambda: {"https": "http://proxy.invalid:3128"}
    )
    wire.outcomes = [make_response(200)]
    web.ConnectionPool().get("https://tickets.invalid/a", 7)
    assert wire.events == [
        "connect proxy.invalid:3128 7",
        "tunnel tickets.invalid",
        "GET /a",
    ]


def test_non_retryable_error_stops_after_one_request_per_connection(spark):
    request_count = spark.sparkContext.accumulator(0)
    service = WebTicketService(
        "https://tickets.invalid/",
        client(lambda *_: request_count.add(1) or (403, "no"), connections=3),
    )
    result = read_pages(spark, service, IncrementalScan(at("2025-01-01"), CLOCK, CLOCK))
    assert "403" in str(result.failure)
    assert (request_count.value, result.sizes) == (3, {})


def test_json_number_formatting_is_preserved(spark):
    service = WebTicketService(
        "https://tickets.invalid/",
        client(lambda *_: (200, '[{"a": 40.70, "b": [1e2]}]')),
    )
    lines = collect_rows(
        read_pages(
            spark, service, IncrementalScan(START, at("2026-01-02"), CLOCK)
        ).records,
        "line",
    )
    assert lines == [('{"a":40.70,"b":[1e2]}',)]


def test_fetch_task_count_is_capped_by_connection_limit(spark):
    responses_df = client(
        lambda *_: (200, str(TaskContext.get().partitionId())), 3
    ).fetch(spark.range(50), F.lit("url"))
    assert responses_df.select("body").distinct().count() == 3


def test_paginates_by_day_and_offset_and_preserves_unknown_fields(spark):
    service = WebTicketService(
        "https://tickets.invalid/?app=test", client(three_tickets_a_day)
    )
    records_df = read_pages(
        spark, service, IncrementalScan(START, CLOCK, CLOCK, page_size=2)
    ).records
    rows = collect_rows(records_df, "cursor_time", "row_offset", "line")
    assert [row[:2] for row in rows] == [
        (end, offset) for end in (at("2026-01-02"), CLOCK) for offset in range(3)
    ]
    assert "\n" not in rows[2][2]
    assert json.loads(rows[2][2])["asked"] == {
        "app": "test",
        "$where": "created_date > '2026-01-01T18:00:00' AND created_date <= '2026-01-02T00:00:00'",
        "$order": "created_date,:id",
        "$limit": "2",
        "$offset": "2",
    }


@pytest.mark.parametrize(
    "body", ['[{"created_date": "2026-01-01T19:00:00"}, {"cre', '{"error": true}', ""]
)
def test_malformed_page_is_not_treated_as_last_page(spark, body):
    service = WebTicketService(
        "https://tickets.invalid/", client(lambda *_: (200, body))
    )
    with pytest.raises(ServiceError, match="after 2 attempts"):
        read_pages(
            spark, service, IncrementalScan(START, CLOCK, CLOCK), ONE_RETRY
        ).or_raise()


def test_extract_selects_update_time_cursor_column_and_raises_if_missing(landing):
    def return_updated_at_if_selected(url, _timeout):
        is_selected = (
            dict(parse_qsl(urlsplit(url).query)).get("$select") == "*,:updated_at"
        )
        return 200, json.dumps(
            [{":updated_at": "2026-01-01T19:00:00.500Z"} if is_selected else {}]
        )

    service = WebTicketService(
        "https://tickets.invalid/", client(return_updated_at_if_selected)
    )
    summary = extract(
        service, landing, START, CLOCK, ExtractOptions(cursor_column=":updated_at")
    )
    assert summary.new_cursor == at("2026-01-01T19:00:00.500")
    with pytest.raises(ServiceError, match="no record has a readable :changed_at"):
        extract(
            service, landing, START, CLOCK, ExtractOptions(cursor_column=":changed_at")
        )


def test_multi_site_fetch_caps_range_at_request_date_and_records_failures(
    spark, warehouse
):
    base_request = {
        "requested_at": CLOCK,
        "longitude": 0.0,
        "start_date": day("2025-12-30"),
        "end_date": day("2026-01-09"),
    }
    requests_df = table(
        spark,
        "weather_requests",
        [base_request | {"request_id": n, "latitude": n} for n in range(4)],
    )
    archive = WebWeatherArchive(
        "https://weather.invalid/", client=client(weather_by_latitude), retry=ONE_RETRY
    )
    weather_df = fetch_site_weather(warehouse, archive, requests_df).read()
    assert collect_rows(weather_df, "date", "temperature_2m_min") == [
        (day("2025-12-30"), 1.5),
        (CLOCK.date(), None),
    ]
    failures_df = warehouse.table(FAILED_REQUESTS).read()
    assert collect_rows(failures_df, "request_id", "reason") == [
        (1, "out_of_tries"),
        (2, "refused"),
        (3, "bad_body"),
    ]


def test_weather_refresh_overwrites_atomically(warehouse):
    archive = WebWeatherArchive(
        "https://weather.invalid/", client=client(weather_by_latitude), retry=ONE_RETRY
    )
    refresh_weather(warehouse, archive, day("2025-11-01"), START)
    refresh_weather(warehouse, archive, day("2025-12-01"), CLOCK)
    with pytest.raises(WeatherUnavailableError):
        refresh_weather(warehouse, archive, day("2025-10-01"), CLOCK, Site(3.0, 0.0))
    assert collect_rows(warehouse.table(WEATHER).read(), "date") == [
        (day("2025-12-01"),),
        (CLOCK.date(),),
    ]


def test_truncates_long_arrays_and_rejects_responses_with_short_arrays(spark):
    payloads = [
        {"time": ["2026-01-01", "later"], "snow": [0.5, "1", 9]},
        {"time": [], "snow": []},
        {"time": ["2026-01-01"], "snow": [1], "rain": []},
        {"snow": [1]},
    ]
    rows = [
        {
            "request_id": request_id,
            "attempt": 1,
            "http_status": 200,
            "body": json.dumps({"daily": daily}),
        }
        for request_id, daily in enumerate(payloads)
    ]
    responses_df = table(spark, "weather_replies", rows)
    assert collect_rows(explode_payloads(responses_df)) == [
        (0, 1, 0, "snow", day("2026-01-01"), 0.5),
        (0, 1, 1, "snow", None, None),
    ]
    assert collect_rows(rejected_replies(responses_df)) == [
        (2, 1, "short_array"),
        (3, 1, "no_time_array"),
    ]
