"""Weekly job: setup, extraction, bronze, silver and gold.

Stages share state only through files and tables, so each can run in a separate process. Every stage is
idempotent, so the whole job can be rerun after an interruption at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import metrics
from ticketmill.plans.bronze import BRONZE, bronze_table, ingest_bronze
from ticketmill.plans.extract import ExtractOptions, extract
from ticketmill.plans.gold import (
    AGENCY_PERFORMANCE,
    BOROUGH_METRICS,
    CHANNEL_TRENDS,
    WEATHER_DATE,
)
from ticketmill.plans.silver import SILVER, refresh_silver_incremental, refresh_silver
from ticketmill.plans.weather import WEATHER, refresh_weather
from ticketmill.quality.gates import AUDIT_LOG, audit_log
from ticketmill.sources.landing import LandingZone
from ticketmill.sources.tickets import TicketService
from ticketmill.sources.weather import CITY_SITE, Site, WeatherArchive
from ticketmill.storage.shards import ShardingScheme
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse
from ticketmill.streaming.versions import LIVE_SILVER, live_silver

log = logging.getLogger(__name__)

STAGES = ("setup", "extract", "bronze", "silver", "gold")

# SQL expression for the number of tickets each table represents, listed in write order.
_TICKET_COUNT_EXPRS = {
    BRONZE: "count(*)",
    AUDIT_LOG: "max_by(total_rows, (run_at, total_rows))",
    SILVER: "count(*)",
    LIVE_SILVER: "count(*)",
    AGENCY_PERFORMANCE.name: "zeroifnull(sum(closed_count))",
    BOROUGH_METRICS.name: "zeroifnull(sum(closed_count + open_count))",
    WEATHER: "NULL",
    WEATHER_DATE.name: "zeroifnull(sum(complaint_count))",
    CHANNEL_TRENDS.name: "zeroifnull(sum(complaint_count))",
}


@dataclass(frozen=True)
class JobSettings:
    """Storage locations and time range for the job. ``clock`` is the run's logical current time.

    With ``incremental_silver``, tickets are stored in a sharded table and only new loads are merged into it.
    """

    schema: str
    warehouse_folder: str
    landing_folder: str
    start: datetime
    clock: datetime
    site: Site = CITY_SITE
    extraction: ExtractOptions = ExtractOptions()
    bronze_files_per_batch: int | None = None
    incremental_silver: bool = False
    sharding: ShardingScheme = ShardingScheme()
    drop_stale_gold_rows: bool = False


@dataclass(frozen=True)
class WeeklyJob:
    """Weekly pipeline over the ticket service and weather archive. Each stage is a method of the same name."""

    spark: SparkSession
    settings: JobSettings
    ticket_service: TicketService
    weather_archive: WeatherArchive

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the given stages in pipeline order. Exceptions propagate and abort the remaining stages."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        for stage in STAGES:
            if stage in stages:
                log.info("starting the %s stage", stage)
                getattr(self, stage)()

    def setup(self) -> None:
        """Create the schema and the landing directory if they do not exist."""
        self._warehouse()
        self._landing().folder.create()

    def extract(self) -> None:
        """Extract records newer than the cursor into the landing zone."""
        settings = self.settings
        extract(
            self.ticket_service,
            self._landing(),
            settings.start,
            settings.clock,
            settings.extraction,
        )

    def bronze(self) -> None:
        """Append unprocessed landing files to the bronze table."""
        ingest_bronze(
            self._warehouse(), self._landing(), self.settings.bronze_files_per_batch
        )

    def silver(self) -> None:
        """Validate, audit and upsert the tickets."""
        warehouse = self._warehouse()
        settings = self.settings
        if settings.incremental_silver:
            refresh_silver_incremental(
                warehouse, bronze_table(warehouse), settings.clock, settings.sharding
            )
        else:
            refresh_silver(warehouse, bronze_table(warehouse).read(), settings.clock)

    def gold(self) -> None:
        """Refresh the weather table, upsert the four gold tables, and set their catalog descriptions."""
        warehouse = self._warehouse()
        settings = self.settings
        tickets_df = self._silver(warehouse).read()
        drop_stale = settings.drop_stale_gold_rows
        AGENCY_PERFORMANCE.publish(
            warehouse,
            metrics.agency_performance(tickets_df, settings.clock),
            drop_stale,
        )
        BOROUGH_METRICS.publish(
            warehouse, metrics.borough_metrics(tickets_df, settings.clock), drop_stale
        )
        weather_table = refresh_weather(
            warehouse,
            self.weather_archive,
            settings.start.date(),
            settings.clock,
            settings.site,
        )
        WEATHER_DATE.publish(
            warehouse,
            metrics.weather_daily_volume(tickets_df, weather_table.read()),
            drop_stale,
        )
        CHANNEL_TRENDS.publish(
            warehouse, metrics.channel_trends(tickets_df), drop_stale
        )

    def table_counts(self) -> DataFrame:
        """Return each existing table's ``row_count`` and the number of ``tickets`` its rows represent."""
        warehouse = self._warehouse()
        table_factories = {
            BRONZE: bronze_table,
            AUDIT_LOG: audit_log,
            LIVE_SILVER: live_silver,
        }
        count_dfs = [
            self.spark.range(0).selectExpr(
                "'' AS table_name", "id AS row_count", "id AS tickets"
            )
        ]
        for name, ticket_count_expr in _TICKET_COUNT_EXPRS.items():
            table = (
                table_factories[name](warehouse)
                if name in table_factories
                else warehouse.table(name)
            )
            if table.exists():
                count_dfs.append(
                    table.read().selectExpr(f"'{name}'", "count(*)", ticket_count_expr)
                )
        return reduce(DataFrame.union, count_dfs)

    def _silver(self, warehouse: Warehouse) -> Table:
        return (
            live_silver(warehouse)
            if self.settings.incremental_silver
            else warehouse.table(SILVER)
        )

    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.settings.schema, self.settings.warehouse_folder
        )

    def _landing(self) -> LandingZone:
        return LandingZone(self.spark, self.settings.landing_folder)
