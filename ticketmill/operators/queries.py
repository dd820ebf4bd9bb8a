"""Read-only queries that run individual steps of the silver and gold jobs on a data directory.

They expose the output of each step, which helps trace an unexpected metric to its cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.dataset import REPORT_AS_OF, load_bronze, load_tickets, load_weather
from ticketmill.operators import cleaning, metrics
from ticketmill.schema import TICKET_KEY


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 15 ticket columns from bronze as raw strings."""
    return cleaning.select_ticket_columns(load_bronze(spark, data_dir))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket columns with whitespace normalized."""
    return cleaning.collapse_whitespace(select_rename(spark, data_dir))


def nullify_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, then replace placeholders such as ``N/A`` with null."""
    return cleaning.nullify_placeholders(collapse_whitespace(spark, data_dir))


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all text cleaning, including case normalization of the agency, location and channel columns."""
    return cleaning.normalize_case(nullify_placeholders(spark, data_dir))


def parse_key_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric ticket ID and the timestamps, leaving the text columns raw."""
    return cleaning.parse_key_and_times(select_rename(spark, data_dir))


def reconcile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored ticket's status with its closing time, which takes precedence."""
    return cleaning.reconcile_status(load_tickets(spark, data_dir)).select(
        TICKET_KEY, "closed_at", "status"
    )


def prepare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw ticket version, cleaned and typed."""
    return cleaning.clean_versions(load_bronze(spark, data_dir))


def winning_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned version of each ticket."""
    return cleaning.deduplicate_versions(load_bronze(spark, data_dir))


def flag_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored ticket's duration is plausible."""
    return cleaning.flag_duration(load_tickets(spark, data_dir)).select(
        TICKET_KEY, "_duration_valid"
    )


def response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ticket's resolution time in hours."""
    return cleaning.add_response_hours(load_tickets(spark, data_dir)).select(
        TICKET_KEY, "response_time_hours"
    )


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the silver job would pass to its data quality checks."""
    return cleaning.silver_rows(load_bronze(spark, data_dir))


def open_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each open ticket in whole hours."""
    return metrics.get_open_tickets(load_tickets(spark, data_dir), REPORT_AS_OF).select(
        TICKET_KEY, "open_age_hours"
    )


def closed_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed ticket count and median and p90 resolution hours per agency, type and closing month."""
    return metrics.closed_monthly_stats(load_tickets(spark, data_dir))


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median age of open tickets per agency and type."""
    return metrics.open_backlog(load_tickets(spark, data_dir), REPORT_AS_OF)


def agency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly resolution times and the open backlog per agency and type."""
    return metrics.agency_performance(load_tickets(spark, data_dir), REPORT_AS_OF)


def borough_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolution times and the open backlog per borough and type."""
    return metrics.borough_metrics(load_tickets(spark, data_dir), REPORT_AS_OF)


def channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per intake channel and creation month."""
    return metrics.channel_trends(load_tickets(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heating complaints per creation day."""
    return metrics.daily_category_counts(load_tickets(spark, data_dir))


def weather_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored weather day with its heating complaint count."""
    return metrics.weather_daily_volume(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )
