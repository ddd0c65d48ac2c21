"""Cluster each city's trips into patterns by origin, destination and time of day."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, cos, isnotnull, lit, pmod, sin
from pyspark.sql.types import ArrayType

from tripyard.functions.clock import DAY, epoch_micros
from tripyard.operators.boxes import BoxGrid
from tripyard.operators.kmeans import fit_kmeans_by_group, with_nearest_centroid
from tripyard.operators.locating import ROUTE_COLUMNS, filter_valid_points
from tripyard.schemas import DOUBLE, LONG, schema
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, measure
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

NUM_PATTERNS = 8
# Radius, in degrees, of the cyclical time-of-day encoding. A 12-hour gap counts as about 11 km.
TIME_ENCODING_RADIUS = 0.05

FEATURES = (*ROUTE_COLUMNS, "clock_x", "clock_y")


def pattern_centres(warehouse: Warehouse) -> Table:
    """Return the table of pattern centroids per city bounding box, as vectors of ``FEATURES``."""
    table_schema = schema(area_id=LONG, centres=ArrayType(ArrayType(DOUBLE)))
    return warehouse.table("pattern_centres", table_schema)


def city_vectors(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Build a row of ``FEATURES`` for each trip and city bounding box containing both endpoints.

    Trips without a timestamp are skipped.
    """
    angle = pmod(epoch_micros("datetime"), lit(DAY)) * (math.tau / DAY)
    vectors = filter_valid_points(trips.where(isnotnull("datetime"))).select(
        "id",
        *ROUTE_COLUMNS,
        (TIME_ENCODING_RADIUS * cos(angle)).alias("clock_x"),
        (TIME_ENCODING_RADIUS * sin(angle)).alias("clock_y"),
    )
    city_grid = BoxGrid(boxes.where(col("kind") == "city"), "area_id")
    return city_grid.join(vectors, "origin", also=city_grid.holds("destination"))


def learn_patterns(
    warehouse: Warehouse, vectors: DataFrame, k: int = NUM_PATTERNS
) -> None:
    """Fit up to ``k`` clusters per city on materialized ``city_vectors`` and save the centroids."""
    pattern_centres(warehouse).replace(
        fit_kmeans_by_group(vectors, "area_id", FEATURES, k).rows
    )


def assign_patterns(warehouse: Warehouse, vectors: DataFrame) -> DataFrame:
    """Assign training or unseen ``city_vectors`` to the nearest saved ``pattern``."""
    centroids = measure(pattern_centres(warehouse).read())
    k = centroids.rows.agg(F.max(array_size("centres"))).first()[0] or 1
    assignments = with_nearest_centroid(
        vectors, centroids, "area_id", FEATURES, k, {"pattern": "centres"}
    )
    return assignments.select("area_id", "id", "pattern")


def run_learn_trip_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit eight patterns per city on the warehouse's trips and assign the trips to them."""
    warehouse = Warehouse(spark, output_dir)
    trips = read_input(spark, data_dir, "trips_ldw")
    vectors = materialize(
        city_vectors(trips, read_input(spark, data_dir, "area_boxes"))
    )
    learn_patterns(warehouse, vectors)
    return assign_patterns(warehouse, vectors)
