"""Entry points that run the reports against a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketmill.dataset import (
    BACKFILL_START,
    REPORT_AS_OF,
    load_bronze,
    load_table,
    load_tickets,
    load_weather,
)
from ticketmill.operators import metrics
from ticketmill.operators.cleaning import clean_versions, get_current_tickets
from ticketmill.reports import (
    dashboard,
    geography,
    heating,
    history,
    recurrence,
    resolution,
    sketches,
    workload,
)
from ticketmill.sources.weather import build_daily_site_weather
from ticketmill.storage.warehouse import Warehouse

MIDYEAR_PUBLICATION = datetime(2026, 6, 1)
COMPLETED_DAYS = (BACKFILL_START.date(), REPORT_AS_OF.date() - timedelta(days=1))


def slowest_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-volume agency/type pairs for the latest completed month, slowest first."""
    tickets = load_tickets(spark, data_dir)
    month = dashboard.latest_completed_month(tickets, "closed_at", REPORT_AS_OF)
    return dashboard.slowest_agencies(
        metrics.closed_monthly_stats(
            tickets.filter(dashboard.is_closed_in_month(month))
        ),
        month,
    )


def backlog_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by open tickets in their high-volume complaint types."""
    tickets = load_tickets(spark, data_dir)
    month = dashboard.latest_completed_month(tickets, "closed_at", REPORT_AS_OF)
    return dashboard.backlog_by_agency(
        dashboard.agency_type_counts(tickets, month), month
    )


def borough_weighted_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's response time, weighted by volume across complaint types."""
    return dashboard.borough_weighted_response(
        metrics.borough_metrics(load_tickets(spark, data_dir), REPORT_AS_OF)
    )


def volume_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series of heating complaints and mean temperature."""
    daily_volume = metrics.weather_daily_volume(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )
    return dashboard.volume_vs_temperature(daily_volume)


def channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, share and month-over-month change per intake channel."""
    return dashboard.channel_series(
        metrics.channel_trends(load_tickets(spark, data_dir))
    )


def resolution_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles citywide, by agency, by borough and by both."""
    return resolution.resolution_cube(load_tickets(spark, data_dir))


def agency_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's monthly, previous-month and rolling three-month median resolution times."""
    return resolution.rolling_trend(load_tickets(spark, data_dir))


def borough_equity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's resolution times with the citywide median for the same complaint type."""
    return resolution.borough_equity(load_tickets(spark, data_dir))


def cohort_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's new tickets closed within 1, 7 and 30 days."""
    return resolution.cohort_closure_rates(load_tickets(spark, data_dir), REPORT_AS_OF)


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often tickets are closed by their due date, per agency and complaint type."""
    return resolution.due_date_compliance(load_bronze(spark, data_dir), REPORT_AS_OF)


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per agency the probability that a ticket is still open after N days, including open tickets."""
    return resolution.survival_curves(load_tickets(spark, data_dir), REPORT_AS_OF)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's inflow, outflow and backlog for every completed day since the backfill start."""
    return workload.daily_backlog(load_tickets(spark, data_dir), *COMPLETED_DAYS)


def backlog_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's open tickets by age band and identify the oldest in each band."""
    return workload.backlog_age_bands(load_tickets(spark, data_dir), REPORT_AS_OF)


def backlog_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days each agency needs to clear its backlog at its rate over the last four weeks."""
    return workload.backlog_clearance(load_tickets(spark, data_dir), REPORT_AS_OF)


def intake_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's ticket volume by hour of the week, for shift planning."""
    return workload.intake_by_hour_of_week(load_tickets(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a complaint type's volume is far above its trailing four-week baseline."""
    return workload.volume_spikes(load_tickets(spark, data_dir))


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat tickets filed within 30 days after a ticket for the same issue was closed."""
    return recurrence.find_repeats_after_closure(load_tickets(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickets into incidents, linking them transitively by shared addresses and lots."""
    return recurrence.incident_clusters(load_bronze(spark, data_dir))


def chronic_heating_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 addresses per borough by number of days with a heating complaint."""
    return heating.chronic_addresses(load_tickets(spark, data_dir))


def heating_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between heating complaints and temperature."""
    return heating.lagged_correlation(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )


def heating_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating complaint volume and response time per five-degree temperature band."""
    return heating.metrics_by_temperature_band(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )


def cold_spell_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cold spell's heating complaints and how many were unresolved when it ended."""
    return heating.cold_spells(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )


def heating_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's additional heating complaints per degree below the heating threshold."""
    return heating.demand_regression(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )


def location_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each ticket's coordinates and community board from bronze."""
    return geography.recover_locations(load_bronze(spark, data_dir))


def community_board_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution times and backlog per community board, to compare districts within a borough."""
    return geography.board_metrics(load_bronze(spark, data_dir), REPORT_AS_OF)


def grid_cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, backlog, median hours and most frequent complaint type per grid cell of about 500 m."""
    return geography.grid_cell_metrics(load_bronze(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of grid cells with high ticket counts."""
    return geography.hotspot_regions(load_bronze(spark, data_dir))


def nearest_site_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each heating ticket's temperature at the nearest weather site with a reading for that date."""
    return geography.nearest_site_temperatures(
        load_bronze(spark, data_dir), _load_site_days(spark, data_dir)
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's mean temperature for every completed day, imputing gaps from the nearest site's reading."""
    return geography.fill_weather_gaps(
        load_weather(spark, data_dir), _load_site_days(spark, data_dir), *COMPLETED_DAYS
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next silver upsert's inserts and updates, flagging those that would revert to older data."""
    return history.build_change_feed(
        get_current_tickets(load_bronze(spark, data_dir)), load_tickets(spark, data_dir)
    )


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket's validity periods, for point-in-time queries of silver as of any past load."""
    return history.build_version_history(load_bronze(spark, data_dir))


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket transitions between statuses and agencies, including reopenings and handoffs."""
    return history.lifecycle_transitions(
        history.build_version_history(load_bronze(spark, data_dir))
    )


def agency_handoff_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resolution times of reassigned and single-agency tickets."""
    return history.handoff_cost(load_bronze(spark, data_dir))


def metric_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and updated tickets have changed the monthly metrics published at midyear."""
    return history.metric_restatement(load_bronze(spark, data_dir), MIDYEAR_PUBLICATION)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's monthly and overall resolution time percentiles from stored sketches."""
    sketch_table = Warehouse.scratch(spark, "sketches").table("resolution_summaries")
    sketch_table.overwrite(sketches.resolution_summaries(load_tickets(spark, data_dir)))
    return sketches.resolution_percentiles(sketch_table.read())


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's monthly and overall count of distinct complaint addresses from stored sketches."""
    sketch_table = Warehouse.scratch(spark, "sketches").table("address_summaries")
    sketch_table.overwrite(sketches.address_summaries(load_tickets(spark, data_dir)))
    return sketches.distinct_addresses(sketch_table.read())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent addresses (heavy hitters) in the raw feed using bounded memory."""
    return sketches.frequent_values(
        clean_versions(load_bronze(spark, data_dir)), "incident_address"
    )


def _load_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_site_weather(
        load_table(spark, data_dir, "weather_requests"),
        load_table(spark, data_dir, "weather_replies"),
    )
