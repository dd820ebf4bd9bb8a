"""Geospatial column expressions. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.json_text import extract_json_number, parse_variant
from ticketmill.functions.lambdas import bind

EARTH_RADIUS_KM = 6371.0


def position(latitude: Column, longitude: Column) -> Column:
    """Build a position struct from a latitude and longitude in degrees."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def validate_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return the position, or null if it is out of range or the (0, 0) placeholder from failed geocoding."""
    is_in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        is_in_range & ((latitude != 0) | (longitude != 0)),
        position(latitude, longitude),
    )


def parse_point(geojson: Column | str) -> Column:
    """Parse a GeoJSON point, ordered ``[longitude, latitude]``, into a position. Return null if it is invalid."""
    return bind(
        F.try_variant_get(parse_variant(geojson), "$.coordinates", "array<variant>"),
        lambda coords: F.when(
            F.size(coords) == 2,
            validate_coordinates(
                extract_json_number(coords[1]), extract_json_number(coords[0])
            ),
        ),
    )


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance in kilometres between two positions, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def grid_index(degrees: Column, cells_per_degree: float) -> Column:
    """Return the row or column index of the grid cell containing a coordinate."""
    return F.floor(degrees * cells_per_degree).cast("int")
