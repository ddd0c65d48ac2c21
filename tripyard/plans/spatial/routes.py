"""Route aggregations over a 0.01-degree grid, and trip distance statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hour,
    isnotnull,
    lit,
    max_by,
)

from tripyard.functions.clock import to_calendar_date
from tripyard.functions.geo import grid_index
from tripyard.operators.locating import (
    ROUTE_COLUMNS,
    filter_valid_points,
    route_distance_km,
)
from tripyard.operators.ordering import top_k_per_group
from tripyard.operators.percentiles import summarize_with_percentiles
from tripyard.schemas import LABELS
from tripyard.sources.inputs import read_input

CELLS_PER_DEGREE = 100
ROUTE_CELLS = ("origin_x", "origin_y", "destination_x", "destination_y")


def similar_trip_groups(
    trips: DataFrame, per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group trips that have a timestamp by origin cell, destination cell and hour of day."""
    return (
        _with_grid_cells(trips.where(isnotnull("datetime")), per_degree)
        .groupBy(*ROUTE_CELLS, hour("datetime").alias("hour"))
        .agg(
            count("*").alias("trips"),
            count_distinct(to_calendar_date("datetime")).alias("days"),
            F.min("id").alias("first_id"),
        )
    )


def top_routes(
    trips: DataFrame, k: int = 5, per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each region's ``k`` busiest routes between different cells, with ``peak_hour``."""
    hourly_counts = (
        _with_grid_cells(trips.where(isnotnull("region")), per_degree)
        .where("origin_x != destination_x OR origin_y != destination_y")
        .groupBy("region", *ROUTE_CELLS, hour("datetime").alias("hour"))
        .count()
    )
    # Rank by trip count, breaking ties by earliest hour. The weight is null for null timestamps.
    peak_hour = max_by("hour", col("count") * 24 - col("hour"))
    routes = hourly_counts.groupBy("region", *ROUTE_CELLS).agg(
        F.sum("count").alias("trips"), peak_hour.alias("peak_hour")
    )
    busiest_routes = top_k_per_group(
        routes, ["region"], [desc("trips"), *ROUTE_CELLS], k
    )
    return busiest_routes.select(
        "region", "position", *ROUTE_CELLS, "trips", "peak_hour"
    )


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact p95 and max trip distance per region and datasource."""
    distances = filter_valid_points(trips).select(
        *LABELS, route_distance_km().alias("km")
    )
    percentiles = {"median_km": 50, "p95_km": 95}
    km = col("km")
    aggregations = {
        "trips": (F.sum, lit(1)),
        "total_km": (F.sum, km),
        "max_km": (F.max, km),
    }
    summary = summarize_with_percentiles(
        distances, LABELS, "km", percentiles, aggregations
    )
    mean = (col("total_km") / col("trips")).alias("mean_km")
    return summary.select(*LABELS, "trips", mean, *percentiles, "max_km")


def run_similar_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the warehouse's trips by similar origin, destination and time of day."""
    return similar_trip_groups(read_input(spark, data_dir, "trips_ldw"))


def run_top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the busiest routes in each region."""
    return top_routes(read_input(spark, data_dir, "trips_ldw"), k)


def run_trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip distances across regions and datasources."""
    return trip_distance_stats(read_input(spark, data_dir, "trips_ldw"))


def _with_grid_cells(trips: DataFrame, per_degree: int) -> DataFrame:
    cells = {
        cell: grid_index(name, per_degree)
        for cell, name in zip(ROUTE_CELLS, ROUTE_COLUMNS)
    }
    return filter_valid_points(trips).withColumns(cells)
