"""Geospatial ticket reports. Coordinates are read from bronze because silver drops them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.geo import (
    grid_index,
    parse_point,
    position,
    validate_coordinates,
)
from ticketmill.functions.lifecycle import centihours, is_open, to_hours
from ticketmill.functions.text import cast_if_matches, parse_decimal
from ticketmill.operators.cleaning import (
    collapse_whitespace,
    get_current_tickets,
    nullify_placeholders,
)
from ticketmill.operators.components import connected_components
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.metrics import borough_metrics, filter_by_category
from ticketmill.operators.nearest import join_nearest_site
from ticketmill.operators.quantiles import (
    build_histogram,
    merge_histograms,
    compute_quantiles,
)
from ticketmill.reports.heating import MEAN_TEMPERATURE
from ticketmill.schema import TICKET_KEY
from ticketmill.sources.weather import CITY_SITE, Site
from ticketmill.storage.scratch import materialize, materialize_measured

CELL_KEYS = ("cell_y", "cell_x")

# These offsets and their negations cover all eight adjacent cells.
_HALF_NEIGHBOURHOOD = ((0, 1), (1, -1), (1, 0), (1, 1))


def get_tickets_with_location(bronze: DataFrame) -> DataFrame:
    """Return the current tickets with their ``position``, its ``origin`` and the raw ``community_board``.

    The latitude and longitude fields take precedence. The ``location`` JSON is parsed only if they are missing or invalid.
    """
    field_position = F.col("stated")
    with_position = (
        bronze.withColumn(
            "stated",
            validate_coordinates(parse_decimal("latitude"), parse_decimal("longitude")),
        )
        .withColumn("position", F.coalesce(field_position, parse_point("location")))
        .withColumn(
            "origin",
            F.when(field_position.isNotNull(), "fields")
            .when(F.col("position").isNotNull(), "location")
            .otherwise("none"),
        )
    )
    return get_current_tickets(
        with_position, keep=["position", "origin", "community_board"]
    )


def recover_locations(bronze: DataFrame) -> DataFrame:
    """Return each ticket's coordinates and its community board, split into number and borough."""
    return _with_board(get_tickets_with_location(bronze)).select(
        TICKET_KEY, "position.*", "origin", "board_no", "board_borough"
    )


def board_metrics(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Compute resolution time and backlog per community board, exposing variation that borough medians hide."""
    tickets = _with_board(get_current_tickets(bronze, keep=["community_board"]))
    return borough_metrics(tickets, as_of, keys=["board_borough", "board_no"])


def grid_cell_metrics(bronze: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Compute ticket count, open count, median hours and most frequent complaint type per non-empty grid cell."""
    keys = [*CELL_KEYS, "complaint_type", is_open().alias("is_open")]
    histogram = build_histogram(
        _assign_grid_cells(bronze, cells_per_degree), keys, centihours()
    )
    medians = compute_quantiles(merge_histograms(histogram, CELL_KEYS), CELL_KEYS)
    type_counts = histogram.groupBy(*CELL_KEYS, "complaint_type").agg(
        F.sum("weight").alias("tickets"),
        F.sum(F.col("weight") * F.col("is_open").cast("int")).alias("open"),
    )
    frequency_sort_key = F.when(
        F.col("complaint_type").isNotNull(),
        F.struct(-F.col("tickets"), "complaint_type"),
    )
    cells = type_counts.groupBy(*CELL_KEYS).agg(
        F.sum("tickets").alias("ticket_count"),
        F.sum("open").alias("open_count"),
        F.min(frequency_sort_key)["complaint_type"].alias("top_type"),
    )
    return cells.join(medians, list(CELL_KEYS)).select(
        *CELL_KEYS,
        "ticket_count",
        "open_count",
        to_hours("median").alias("median_hours"),
        "top_type",
    )


def hotspot_regions(bronze: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Group dense cells (ticket count above the mean of non-empty cells) into regions connected by edge or corner.

    Returns one row per dense cell, with its region's totals and lowest-ID cell.
    """
    cell_counts = (
        _assign_grid_cells(bronze, cells_per_degree)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("ticket_count"))
    )
    cells, metrics = materialize_measured(
        cell_counts, "cells", tickets=F.zeroifnull(F.sum("ticket_count"))
    )
    floored_mean = metrics["tickets"] // max(metrics["row_count"], 1)
    dense_cells = cells.filter(F.col("ticket_count") > floored_mean).withColumn(
        "node", _cell_id()
    )

    adjacent_id = F.explode(
        F.array(*(_cell_id(*offset) for offset in _HALF_NEIGHBOURHOOD))
    ).alias("other")
    edges = dense_cells.select("node", adjacent_id).join(
        dense_cells.select(F.col("node").alias("other")), "other", "left_semi"
    )
    members = dense_cells.join(connected_components(edges), "node", "left").withColumn(
        "region", F.coalesce("component", "node")
    )
    regions = members.groupBy("region").agg(
        F.min_by("cell_y", "node").alias("region_y"),
        F.min_by("cell_x", "node").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("ticket_count").alias("region_tickets"),
    )
    return join_lookup(
        members, materialize(regions, "regions"), ["region"], "node"
    ).drop("node", "component", "region")


def nearest_site_temperatures(bronze: DataFrame, site_weather: DataFrame) -> DataFrame:
    """Join each geolocated heating ticket to that day's mean temperature at the nearest site with a reading."""
    tickets = (
        filter_by_category(get_tickets_with_location(bronze))
        .select(TICKET_KEY, "date", "position")
        .dropna(subset="position")
    )
    nearest = _with_nearest_reading(tickets, TICKET_KEY, site_weather)
    return nearest.select(
        TICKET_KEY, "date", "request_id", "distance_km", MEAN_TEMPERATURE
    )


def fill_weather_gaps(
    weather: DataFrame,
    site_weather: DataFrame,
    start_date: date,
    end_date: date,
    site: Site = CITY_SITE,
) -> DataFrame:
    """Return a site's mean temperature for every date in a range, so that joins on date do not drop tickets.

    Missing means are imputed from the nearest reading, identified by ``request_id`` and ``distance_km``.
    """
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("date")
    date_spine = weather.sparkSession.range(1, numPartitions=1).select(dates)
    days = date_spine.join(weather.select("date", MEAN_TEMPERATURE), "date", "left")
    site_position = position(F.lit(site.latitude), F.lit(site.longitude)).alias(
        "position"
    )
    nearest = _with_nearest_reading(
        days.filter(F.isnull(MEAN_TEMPERATURE)).select("date", site_position),
        "date",
        site_weather,
    )
    imputed = nearest.select("date", MEAN_TEMPERATURE, "request_id", "distance_km")
    return days.dropna(subset=MEAN_TEMPERATURE).unionByName(
        imputed, allowMissingColumns=True
    )


def _with_board(tickets: DataFrame) -> DataFrame:
    parts = F.split(F.trim("community_board"), " ", 2)
    parsed = tickets.withColumns(
        {"board_no": parts[0], "board_borough": F.get(parts, 1)}
    )
    cleaned = nullify_placeholders(
        collapse_whitespace(parsed, ["board_borough"]), ["board_borough"]
    )
    board_no = F.nullifzero(cast_if_matches("board_no", r"\d\d?", "int"))
    return cleaned.withColumns(
        {"board_no": board_no, "board_borough": F.initcap("board_borough")}
    )


def _with_nearest_reading(
    points: DataFrame, point_id: str, site_weather: DataFrame
) -> DataFrame:
    """Join each point to its nearest reading. Requests often repeat, so first deduplicate to the latest per site and date."""
    latest_readings = (
        site_weather.dropna(subset=MEAN_TEMPERATURE)
        .groupBy(
            "date",
            position(F.col("latitude"), F.col("longitude")).alias("site_position"),
        )
        .agg(
            F.max(F.struct("requested_at", "request_id", MEAN_TEMPERATURE)).alias(
                "newest"
            )
        )
        .select("date", "site_position", "newest.*")
    )
    return join_nearest_site(
        points,
        latest_readings,
        ["date"],
        point_id,
        [F.col("requested_at"), F.col("request_id")],
    )


def _assign_grid_cells(bronze: DataFrame, cells_per_degree: int) -> DataFrame:
    indices = (
        grid_index(F.col("position")[axis], cells_per_degree)
        for axis in ("latitude", "longitude")
    )
    return (
        get_tickets_with_location(bronze)
        .dropna(subset="position")
        .withColumns(dict(zip(CELL_KEYS, indices)))
    )


def _cell_id(y_offset: int = 0, x_offset: int = 0) -> Column:
    """Encode the cell at the given offset as a single ID that preserves (``cell_y``, ``cell_x``) sort order."""
    return (
        (F.col("cell_y").cast("bigint") + y_offset) * 2**32 + F.col("cell_x") + x_offset
    )
