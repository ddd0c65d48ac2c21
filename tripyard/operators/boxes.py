"""Spatial join of points to bounding boxes, implemented as an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from tripyard.functions.geo import cell_id
from tripyard.operators.joins import broadcast_limit, lookup_join
from tripyard.sources.scratch import materialize_with_metrics

_BOUNDS = ("min_lon", "max_lon", "min_lat", "max_lat")

# Grid cells per degree, finest first. On the coarsest grid no box overlaps more than four cells.
_RESOLUTIONS = tuple(2.0**power for power in range(6, -9, -1))
_CELLS_PER_BOX = 16
_MAX_EXTRA_CELLS = 20_000


class BoxGrid:
    """A spatial index that maps grid cells to the bounding boxes overlapping them.

    Uses the finest resolution that keeps the index within a fixed cell budget per box, so even a
    global box cannot cause a row explosion. Each point is compared only with the boxes in its cell.
    Boxes with a null bound or a minimum above the maximum match nothing. Bounds are inclusive.
    """

    def __init__(self, boxes: DataFrame, *columns: Column | str):
        """Index ``boxes``, keeping the ``columns`` that a join adds to the points."""
        boxes = boxes.where("min_lon <= max_lon AND min_lat <= max_lat")
        self._resolution = lit(_finest_resolution(boxes))
        west, east, south, north = (
            _grid_index(col(name), self._resolution) for name in _BOUNDS
        )
        exploded = boxes.withColumn("_x", explode(sequence(west, east))).withColumn(
            "_y", explode(sequence(south, north))
        )
        bounds = [col(name).alias(f"_{name}") for name in _BOUNDS]
        cell = cell_id(col("_x"), col("_y")).alias("_cell")
        self._cells = materialize_with_metrics(exploded.select(cell, *bounds, *columns))

    @property
    def is_small(self) -> bool:
        """Whether the grid can be broadcast, so that a join does not shuffle the points."""
        return self._cells.size <= broadcast_limit(self._cells.rows.sparkSession)

    def join(
        self,
        points: DataFrame,
        side: str,
        how: str = "inner",
        also: Column | None = None,
    ) -> DataFrame:
        """Join each row to the boxes containing its point (``<side>_lon``, ``<side>_lat``)."""
        x, y = (
            _grid_index(col(f"{side}_{axis}"), self._resolution)
            for axis in ("lon", "lat")
        )
        condition = self.holds(side) if also is None else self.holds(side) & also
        indexed_points = points.withColumn("_cell", cell_id(x, y))
        joined = lookup_join(indexed_points, self._cells, ["_cell"], how, condition)
        return joined.drop("_cell", *(f"_{name}" for name in _BOUNDS))

    @staticmethod
    def holds(side: str) -> Column:
        """Build a point-in-box predicate; pass as ``also`` to require a second point in the box."""
        lon = col(f"{side}_lon")
        lat = col(f"{side}_lat")
        west, east, south, north = (col(f"_{name}") for name in _BOUNDS)
        return lon.between(west, east) & lat.between(south, north)


def _grid_index(degrees: Column, resolution: Column) -> Column:
    """Convert a coordinate to a grid index, clamping it (even if infinite) to [-180, 180]."""
    return floor(least(greatest(degrees, lit(-180.0)), lit(180.0)) * resolution)


def _finest_resolution(boxes: DataFrame) -> float:
    resolution = col("resolution")
    west, east, south, north = (_grid_index(col(name), resolution) for name in _BOUNDS)
    extra_cells = F.sum((east - west + 1) * (north - south + 1) - _CELLS_PER_BOX)
    candidates = boxes.withColumn("resolution", explode(lit(list(_RESOLUTIONS))))
    costs = dict(candidates.groupBy("resolution").agg(extra_cells).collect())
    return next(res for res in _RESOLUTIONS if costs.get(res, 0) <= _MAX_EXTRA_CELLS)
