"""Parse warehouse trip coordinates into numeric columns, correcting the swapped axes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tripyard.functions.geo import haversine_km
from tripyard.functions.keys import all_of
from tripyard.functions.points import is_valid_lon_lat

SIDES = ("origin", "destination")
ROUTE_COLUMNS = ("origin_lon", "origin_lat", "destination_lon", "destination_lat")


def is_valid_point(side: str) -> Column:
    """Check that a trip's origin or destination has numeric, in-range coordinates."""
    return is_valid_lon_lat(col(f"lat_{side}"), col(f"long_{side}"))


def filter_valid_points(trips: DataFrame, *sides: str) -> DataFrame:
    """Keep trips with valid ``sides`` (default: both) and add ``<side>_lon`` and ``<side>_lat``."""
    sides = sides or SIDES
    coords = {
        name: value
        for side in sides
        for name, value in _parse_coordinates(side).items()
    }
    return trips.where(all_of(is_valid_point(side) for side in sides)).withColumns(
        coords
    )


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Add ``ROUTE_COLUMNS`` and ``distance_km`` to all trips, using null for invalid points."""
    coords = {
        name: when(is_valid_point(side), value)
        for side in SIDES
        for name, value in _parse_coordinates(side).items()
    }
    has_route = isnotnull("origin_lon") & isnotnull("destination_lon")
    return trips.withColumns(coords).withColumn(
        "distance_km", when(has_route, route_distance_km())
    )


def route_distance_km() -> Column:
    """Return a trip's great-circle distance, computed from its ``ROUTE_COLUMNS``."""
    return haversine_km(*map(col, ROUTE_COLUMNS))


def _parse_coordinates(side: str) -> dict[str, Column]:
    # The warehouse columns are swapped: lat_* holds the longitude and long_* holds the latitude.
    return {
        f"{side}_lon": col(f"lat_{side}").try_cast("double"),
        f"{side}_lat": col(f"long_{side}").try_cast("double"),
    }
