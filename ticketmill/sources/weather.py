"""Weather archive clients and response parsing.

A *request* has ``request_id``, ``requested_at``, ``latitude``, ``longitude``, ``start_date`` and
``end_date``. Each attempt produces a *response* with ``request_id``, ``attempt``, ``http_status`` and a
``body`` whose ``daily`` object holds a ``time`` array and one parallel array per variable.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.json_text import extract_json_number, parse_variant
from ticketmill.functions.lambdas import bind
from ticketmill.functions.times import timestamp_literal, parse_date
from ticketmill.operators.ordering import first_per_key
from ticketmill.schema import TEMPERATURE_COLUMNS
from ticketmill.sources.retry import (
    DEFAULT_RETRY,
    HTTP_OK,
    RetryPolicy,
    is_transient,
    send_with_retries,
)
from ticketmill.sources.web import WebClient, build_url


class Site(NamedTuple):
    """The coordinates of a weather location, in degrees."""

    latitude: float
    longitude: float


# Reference location for the city's weather.
CITY_SITE = Site(40.7128, -74.006)

# Request timeout in seconds.
WEATHER_TIMEOUT = 30


class WeatherArchive(Protocol):
    """Interface for sources of daily weather by site."""

    def days(
        self, spark: SparkSession, site: Site, start: date, as_of: datetime
    ) -> DataFrame:
        """Return :func:`build_daily_site_weather` rows for one or more requests for the site from ``start`` onward."""


@dataclass(frozen=True)
class RecordedWeatherArchive:
    """A weather archive backed by recorded requests and responses."""

    requests: DataFrame
    replies: DataFrame

    def days(
        self, spark: SparkSession, site: Site, start: date, as_of: datetime
    ) -> DataFrame:
        """Return daily weather for recorded requests with this exact site and start date, ignoring ``as_of``."""
        same_site = (F.col("latitude") == site.latitude) & (
            F.col("longitude") == site.longitude
        )
        return build_daily_site_weather(
            self.requests.filter(same_site & (F.col("start_date") == start)),
            self.replies,
        )


@dataclass(frozen=True)
class WebWeatherArchive:
    """An HTTP client for a daily weather archive, with dates in ``time_zone``."""

    url: str
    time_zone: str = "UTC"
    client: WebClient = WebClient(WEATHER_TIMEOUT)
    retry: RetryPolicy = DEFAULT_RETRY

    def answer(self, requests: DataFrame) -> DataFrame:
        """Send the requests from the executors and return the responses from every attempt."""
        parameters = {
            **{name: F.col(name) for name in ("latitude", "longitude", "start_date")},
            "end_date": _effective_end_date(),
            "daily": F.lit(",".join(TEMPERATURE_COLUMNS)),
            "timezone": F.lit(self.time_zone),
        }
        url = build_url(self.url, parameters)
        result = send_with_retries(
            requests, lambda pending: self.client.fetch(pending, url), self.retry
        )
        return result.rows.select("request_id", "attempt", "http_status", "body")

    def days(
        self, spark: SparkSession, site: Site, start: date, as_of: datetime
    ) -> DataFrame:
        """Fetch daily weather from ``start`` through the ``as_of`` date in a single request."""
        request = spark.range(1, numPartitions=1).select(
            F.col("id").alias("request_id"),
            timestamp_literal(as_of).alias("requested_at"),
            F.lit(site.latitude).alias("latitude"),
            F.lit(site.longitude).alias("longitude"),
            F.lit(start).alias("start_date"),
            F.lit(as_of.date()).alias("end_date"),
        )
        return build_daily_site_weather(
            request, self.answer(request), self.retry.attempts
        )


def explode_payloads(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per ``time`` index and variable, accepting any variable name."""
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK)
    payloads = ok_responses.select(
        "request_id", "attempt", F.inline(F.array(_parse_payload("body")))
    )
    series = payloads.filter(F.col("defect").isNull()).select(
        "request_id",
        "attempt",
        "days",
        F.explode("variables").alias("variable_name", "readings"),
    )
    entries = F.slice(F.arrays_zip("days", "readings"), 1, F.size("days"))
    return series.select("*", F.posexplode(entries).alias("day_index", "entry")).select(
        "request_id",
        "attempt",
        "day_index",
        "variable_name",
        _day("entry.days").alias("date"),
        extract_json_number("entry.readings").alias("reading"),
    )


def rejected_replies(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses that :func:`explode_payloads` drops as invalid, with the ``reason``."""
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK)
    errors = F.array_compact(F.array(_parse_payload("body")["defect"]))
    return ok_responses.select(
        "request_id", "attempt", F.explode(errors).alias("reason")
    )


def build_daily_site_weather(
    requests: DataFrame,
    responses: DataFrame,
    max_attempts: int = DEFAULT_RETRY.attempts,
) -> DataFrame:
    """Return one row per successful request and date in its range, with the three temperature columns.

    The range is capped at the request date. Duplicate dates keep the last readings in the payload.
    """
    successful = _resolve_request_outcomes(requests, responses, max_attempts).filter(
        F.col("reason").isNull()
    )
    empty_readings = F.array().cast("array<variant>")
    series = (
        F.coalesce(F.try_element_at("variables", F.lit(name)), empty_readings).alias(
            name
        )
        for name in TEMPERATURE_COLUMNS
    )
    entries = successful.select(
        *requests.columns,
        F.posexplode(F.arrays_zip("days", *series)).alias("index", "entry"),
    )
    daily_weather = (
        entries.withColumn("date", _day("entry.days"))
        .filter(F.col("date").between(F.col("start_date"), _effective_end_date()))
        .select(
            "request_id",
            "date",
            "latitude",
            "longitude",
            *(
                extract_json_number(f"entry.{name}").alias(name)
                for name in TEMPERATURE_COLUMNS
            ),
            "requested_at",
            "index",
        )
    )
    return first_per_key(daily_weather, ["request_id", "date"], [F.desc("index")]).drop(
        "index"
    )


def failed_requests(
    requests: DataFrame,
    responses: DataFrame,
    max_attempts: int = DEFAULT_RETRY.attempts,
) -> DataFrame:
    """Return requests with no valid response. ``reason`` is ``refused``, ``out_of_tries`` or ``bad_body``."""
    return (
        _resolve_request_outcomes(requests, responses, max_attempts)
        .select("request_id", "http_status", "reason")
        .dropna(subset="reason")
    )


def _resolve_request_outcomes(
    requests: DataFrame, responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Join each request to its first non-transient response, adding the parsed payload and any failure ``reason``."""
    terminal_responses = responses.filter(
        F.col("attempt").between(1, max_attempts) & ~is_transient()
    )
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast every response body.
    joined = requests.join(terminal_responses.hint("merge"), "request_id", "left")
    outcomes = first_per_key(joined, ["request_id"], [F.asc("attempt")])
    reason = (
        F.when(F.col("http_status").isNull(), "out_of_tries")
        .when(F.col("http_status") != HTTP_OK, "refused")
        .when(F.col("defect").isNotNull(), "bad_body")
    )
    return outcomes.select("*", F.inline(F.array(_parse_payload("body")))).withColumn(
        "reason", reason
    )


def _parse_payload(body_col: str) -> Column:
    """Parse a body into a struct of ``days``, ``variables`` (the other arrays) and ``defect`` (null if valid)."""
    daily = F.try_variant_get(parse_variant(body_col), "$.daily", "map<string,variant>")
    daily_arrays = F.transform_values(
        daily, lambda _, value: value.try_cast("array<variant>")
    )

    def build_payload(arrays: Column) -> Column:
        days = F.try_element_at(arrays, F.lit("time"))
        has_short_array = F.exists(
            F.map_values(arrays), lambda readings: F.size(readings) < F.size(days)
        )
        return F.struct(
            days.alias("days"),
            F.map_filter(arrays, lambda name, _: name != "time").alias("variables"),
            F.when(days.isNull(), "no_time_array")
            .when(has_short_array, "short_array")
            .alias("defect"),
        )

    return bind(
        F.map_filter(daily_arrays, lambda _, value: value.isNotNull()), build_payload
    )


def _day(column: str) -> Column:
    return parse_date(f"try_cast({column} AS string)")


def _effective_end_date() -> Column:
    """Cap ``end_date`` at the request date, because the archive rejects future dates."""
    return F.least("end_date", F.col("requested_at").cast("date"))
