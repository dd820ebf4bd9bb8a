"""Loaders for the directory of exported Parquet tables used by the predefined queries.

Each package has a ``queries`` module whose functions take ``(spark, data_dir)`` and run one job or
report against that directory, using the reporting period defined here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType, TimestampType

from ticketmill.session import configure
from ticketmill.sources.tickets import IncrementalScan, ExportedTicketService
from ticketmill.sources.weather import RecordedWeatherArchive

BACKFILL_START = datetime(2025, 10, 1)
REPORT_AS_OF = datetime(2026, 12, 15)
BACKFILL_SCAN = IncrementalScan(
    after=BACKFILL_START, until=REPORT_AS_OF, clock=REPORT_AS_OF
)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, treating timezone-naive timestamps as UTC.

    The type is set in the read schema because a cast would block predicate pushdown of null checks.
    """
    path = f"{data_dir}/{table_name}.parquet"
    schema = configure(spark).read.parquet(path).schema
    for field in schema:
        if isinstance(field.dataType, TimestampNTZType):
            field.dataType = TimestampType()
    return spark.read.schema(schema).parquet(path)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bronze table, with one row per fetched ticket version."""
    return load_table(spark, data_dir, "bronze_complaints")


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed ticket table, with one row per ticket."""
    return load_table(spark, data_dir, "stored_tickets")


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city weather table, with one row per day."""
    return load_table(spark, data_dir, "stored_weather")


def load_ticket_service(spark: SparkSession, data_dir: str) -> ExportedTicketService:
    """Return a ticket service backed by the exported source records in ``data_dir``."""
    return ExportedTicketService(load_table(spark, data_dir, "source_records"))


def load_weather_archive(spark: SparkSession, data_dir: str) -> RecordedWeatherArchive:
    """Return a weather archive backed by the recorded requests and responses in ``data_dir``."""
    requests_df, responses_df = (
        load_table(spark, data_dir, name)
        for name in ("weather_requests", "weather_replies")
    )
    return RecordedWeatherArchive(requests_df, responses_df)
