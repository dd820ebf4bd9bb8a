"""Weather jobs: refresh the city's daily weather and fetch weather for multiple sites."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.quality.gates import report_rejects
from ticketmill.schema import TEMPERATURE_COLUMNS
from ticketmill.sources.weather import (
    CITY_SITE,
    Site,
    WeatherArchive,
    WebWeatherArchive,
    failed_requests,
    build_daily_site_weather,
)
from ticketmill.storage.scratch import materialize_measured
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

WEATHER = "weather_daily"
SITE_WEATHER = "weather_by_site"
FAILED_REQUESTS = "weather_failed_requests"


class WeatherUnavailableError(RuntimeError):
    """Raised when the archive returns no valid response. The weather table is left unchanged."""


def refresh_weather(
    warehouse: Warehouse,
    archive: WeatherArchive,
    start: date,
    clock: datetime,
    site: Site = CITY_SITE,
) -> Table:
    """Overwrite the weather table with the daily readings from the latest request with a valid response.

    Each run is a full refresh because the archive revises past readings and the date range is small.
    """
    fetched_df = archive.days(warehouse.spark, site, start, clock)
    daily_df, metrics = materialize_measured(
        fetched_df,
        "days",
        newest=F.expr("max_by(request_id, (requested_at, request_id))"),
    )
    if (latest_request_id := metrics["newest"]) is None:
        raise WeatherUnavailableError(
            f"no usable weather reply for {site} from {start} on"
        )
    table = warehouse.table(WEATHER)
    table.overwrite(
        daily_df.filter(F.col("request_id") == latest_request_id).select(
            "date", *TEMPERATURE_COLUMNS
        )
    )
    log.info("wrote %d days to %s", table.read().count(), table.name)
    return table


def diff_weather(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``added``, ``dropped`` and ``revised`` days with their mean temperature before and after a refresh."""
    old, new = F.col("old"), F.col("new")
    temperatures = F.struct(*TEMPERATURE_COLUMNS)
    joined_df = before.select("date", temperatures.alias("old")).join(
        after.select("date", temperatures.alias("new")), "date", "full"
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        "date",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .otherwise("revised")
        .alias("change_type"),
        old["temperature_2m_mean"].alias("mean_before"),
        new["temperature_2m_mean"].alias("mean_after"),
    )


def fetch_site_weather(
    warehouse: Warehouse, archive: WebWeatherArchive, requests_df: DataFrame
) -> Table:
    """Fetch weather for the requested sites and date ranges and upsert the daily readings.

    A failed request does not abort the others. Failures are stored and logged so they can be retried.
    """
    responses_df = archive.answer(requests_df)
    report_rejects(
        failed_requests(requests_df, responses_df, archive.retry.attempts),
        warehouse.table(FAILED_REQUESTS),
    )
    table = warehouse.table(SITE_WEATHER)
    table.upsert(
        build_daily_site_weather(requests_df, responses_df, archive.retry.attempts),
        ["request_id", "date"],
    )
    return table
