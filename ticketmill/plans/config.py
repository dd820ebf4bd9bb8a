"""Build the weekly job from a TOML config file such as ``conf/weekly.toml``."""

from __future__ import annotations

import tomllib
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from ticketmill.dataset import load_weather_archive, load_ticket_service
from ticketmill.functions.times import as_utc
from ticketmill.plans.extract import ExtractOptions
from ticketmill.plans.weekly import JobSettings, WeeklyJob
from ticketmill.sources.tickets import (
    CREATION_FIELD,
    PAGE_SIZE,
    TICKET_TIMEOUT,
    WebTicketService,
)
from ticketmill.sources.weather import (
    CITY_SITE,
    WEATHER_TIMEOUT,
    Site,
    WebWeatherArchive,
)
from ticketmill.sources.web import WebClient
from ticketmill.storage.shards import ShardingScheme

_REQUIRED_KEYS = ("schema", "warehouse_folder", "landing_folder", "start")

_DEFAULTS = {
    "job": {
        **dict.fromkeys(_REQUIRED_KEYS),
        "bronze_files_per_batch": None,
        "incremental_silver": False,
        "shard_span": ShardingScheme.span,
        "drop_stale_gold_rows": False,
    },
    "tickets": {
        "url": None,
        "export_folder": None,
        "timeout_seconds": TICKET_TIMEOUT,
        "connections": 8,
        "page_size": PAGE_SIZE,
        "days_per_commit": ExtractOptions.days_per_commit,
        "cursor_column": CREATION_FIELD,
        "lookback_hours": 0,
    },
    "weather": {
        "url": None,
        "export_folder": None,
        "timeout_seconds": WEATHER_TIMEOUT,
        "time_zone": "UTC",
        **CITY_SITE._asdict(),
    },
}


def load_job_from_file(spark: SparkSession, path: str, run_time: datetime) -> WeeklyJob:
    """Build the job configured in ``path`` for a run at ``run_time``."""
    job, tickets, weather = _read_sections(path)
    settings = JobSettings(
        schema=job["schema"],
        warehouse_folder=job["warehouse_folder"],
        landing_folder=job["landing_folder"],
        start=as_utc(datetime.fromisoformat(str(job["start"]))),
        clock=as_utc(run_time),
        site=Site(weather["latitude"], weather["longitude"]),
        extraction=ExtractOptions(
            cursor_column=tickets["cursor_column"],
            lookback=timedelta(hours=tickets["lookback_hours"]),
            page_size=tickets["page_size"],
            days_per_commit=tickets["days_per_commit"],
        ),
        bronze_files_per_batch=job["bronze_files_per_batch"],
        incremental_silver=job["incremental_silver"],
        sharding=ShardingScheme(span=job["shard_span"]),
        drop_stale_gold_rows=job["drop_stale_gold_rows"],
    )
    if tickets["url"]:
        service = WebTicketService(
            tickets["url"],
            WebClient(tickets["timeout_seconds"], tickets["connections"]),
        )
    else:
        service = load_ticket_service(spark, tickets["export_folder"])
    if weather["url"]:
        archive = WebWeatherArchive(
            weather["url"],
            weather["time_zone"],
            WebClient(weather["timeout_seconds"], 1),
        )
    else:
        archive = load_weather_archive(spark, weather["export_folder"])
    return WeeklyJob(spark, settings, service, archive)


def _read_sections(path: str) -> list[dict[str, Any]]:
    """Return the three config sections with defaults applied. Unknown keys raise, so typos are not silently ignored."""
    with open(path, "rb") as file:
        config = {section: {} for section in _DEFAULTS} | tomllib.load(file)
    errors = [f"unknown section {name}" for name in config if name not in _DEFAULTS]
    for section, defaults in _DEFAULTS.items():
        errors += [
            f"unknown setting {section}.{name}"
            for name in config[section]
            if name not in defaults
        ]
    errors += [
        f"job.{name} is missing" for name in _REQUIRED_KEYS if name not in config["job"]
    ]
    for service in ("tickets", "weather"):
        if ("url" in config[service]) == ("export_folder" in config[service]):
            errors.append(f"{service} needs either url or export_folder")
    if errors:
        raise ValueError(f"{path}: {'; '.join(errors)}")
    return [defaults | config[section] for section, defaults in _DEFAULTS.items()]
