"""Expressions for points: WKT ``POINT (x y)`` in input files, two string columns in the warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, get, lit, replace, split

# Prefix and suffix of a well-known text (WKT) point.
POINT_OPEN = "POINT ("
POINT_CLOSE = ")"

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
# Fast path: the integer part alone shows that nearly all coordinates are in range. Matching these
# patterns first avoids a cast to double, which costs more than the regex.
_IN_RANGE_LONGITUDE_PATTERN = r"-?(?:1[0-7][0-9]|[0-9]{1,2})(?:\.[0-9]+)?"
_IN_RANGE_LATITUDE_PATTERN = r"-?[1-8]?[0-9](?:\.[0-9]+)?"


def strip_point(point: Column) -> Column:
    """Remove every ``POINT (`` and ``)`` from the string, without validating or trimming it."""
    return replace(replace(point, lit(POINT_OPEN)), lit(POINT_CLOSE))


def split_point(point: Column) -> tuple[Column, Column]:
    """Split the stripped point at its first space. The second part is null if there is no space."""
    coordinates = split(strip_point(point), " ", 2)
    return get(coordinates, 0), get(coordinates, 1)


def format_point(x: Column, y: Column) -> Column:
    """Format two coordinates as ``POINT (x y)``, returning null if either is null."""
    return concat(lit(POINT_OPEN), x, lit(" "), y, lit(POINT_CLOSE))


def is_well_formed_point(point: Column) -> Column:
    """Check whether the string is exactly ``POINT (x y)`` with two plain decimal numbers."""
    return _matches_point_pattern(point, NUMBER_PATTERN, NUMBER_PATTERN)


def is_valid_point(point: Column) -> Column:
    """Check whether the string is a well-formed point with longitude and latitude in range."""
    matches_fast_path = _matches_point_pattern(
        point, _IN_RANGE_LONGITUDE_PATTERN, _IN_RANGE_LATITUDE_PATTERN
    )
    return matches_fast_path | (
        is_well_formed_point(point) & is_valid_lon_lat(*split_point(point))
    )


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check whether the longitude and latitude strings are plain decimal numbers within range."""
    return _is_in_range(lon, 180, _IN_RANGE_LONGITUDE_PATTERN) & _is_in_range(
        lat, 90, _IN_RANGE_LATITUDE_PATTERN
    )


def _is_in_range(coordinate: Column, limit: int, fast_path_pattern: str) -> Column:
    in_range = coordinate.rlike(rf"\A{NUMBER_PATTERN}\z") & (
        F.abs(coordinate.try_cast("double")) <= limit
    )
    return coordinate.rlike(rf"\A{fast_path_pattern}\z") | in_range


def _matches_point_pattern(point: Column, x_pattern: str, y_pattern: str) -> Column:
    return point.rlike(rf"\APOINT \({x_pattern} {y_pattern}\)\z")
