"""Distances and grid cells on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0

_CELL_BITS = 31
_CELL_SHIFT = 1 << (_CELL_BITS - 1)


def haversine_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the great-circle distance in km between two points. Both must be non-null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    # Clamp the value, as floating-point error can push it just above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_km(lon: Column, lat: Column) -> list[Column]:
    """Convert a point to 3D Cartesian coordinates, continuous at the poles and the antimeridian."""
    parallel_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return [
        parallel_radius * cos(radians(lon)),
        parallel_radius * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    ]


def grid_index(name: str, per_degree: float) -> Column:
    """Return a coordinate's grid index along one axis, with ``per_degree`` cells per degree."""
    return floor(col(name) * float(per_degree)).cast("int")


def cell_id(x: Column, y: Column) -> Column:
    """Pack two grid indices into a single cell ID. IDs sort by ``x`` and then ``y``."""
    return shiftleft(x.cast("long") + _CELL_SHIFT, _CELL_BITS) + y + _CELL_SHIFT


def point_cell_id(prefix: str, per_degree: float) -> Column:
    """Return the ID of the cell containing the point in ``<prefix>_lon`` and ``<prefix>_lat``."""
    return cell_id(
        grid_index(f"{prefix}_lon", per_degree), grid_index(f"{prefix}_lat", per_degree)
    )


def decode_cell_id(name: str, prefix: str) -> list[Column]:
    """Decode a cell ID into the columns ``<prefix>_x`` and ``<prefix>_y``."""
    x = shiftright(name, _CELL_BITS) - _CELL_SHIFT
    y = col(name).bitwiseAND((1 << _CELL_BITS) - 1) - _CELL_SHIFT
    return [x.cast("int").alias(f"{prefix}_x"), y.cast("int").alias(f"{prefix}_y")]


def adjacent_cell_ids(name: str) -> Column:
    """Return an array with the IDs of the eight adjacent cells."""
    offsets = [
        (dx << _CELL_BITS) + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy
    ]
    return array(*[col(name) + offset for offset in offsets])
