"""Reports on bounding-box areas. A trip is counted in every box that contains its point."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from tripyard.functions.clock import week_start
from tripyard.functions.points import is_valid_lon_lat
from tripyard.operators.boxes import BoxGrid
from tripyard.operators.locating import ROUTE_COLUMNS, SIDES, filter_valid_points
from tripyard.operators.ordering import keep_first
from tripyard.plans.reports.weekly import weeks_covered
from tripyard.schemas import LABELS
from tripyard.sources.inputs import read_input


def weekly_average_by_box(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count timestamped trips starting in each box and average over all weeks the table spans."""
    origins = filter_valid_points(trips.where(isnotnull("datetime")), "origin").select(
        "origin_lon", "origin_lat", week_start("datetime").alias("week_start")
    )
    totals = (
        BoxGrid(boxes, "area_id")
        .join(origins, "origin")
        .groupBy("area_id")
        .agg(
            count("*").alias("trips"),
            count_distinct("week_start").alias("active_weeks"),
        )
    )
    return _with_weekly_average(
        boxes.select("area_id").join(totals, "area_id", "left"), trips
    )


def weekly_average_in_area(
    trips: DataFrame,
    bounds: tuple[float, float, float, float],
    region: str | None = None,
) -> DataFrame:
    """Return one row of ``weekly_average_by_box`` metrics for ``bounds`` (west, south, east, north).

    Bounds with ``west > east`` cross the antimeridian. ``region`` optionally filters the trips.
    """
    west, south, east, north = bounds
    lon = col("origin_lon")
    is_in_lon_range = (
        lon.between(west, east) if west <= east else (lon >= west) | (lon <= east)
    )
    region_trips = trips if region is None else trips.where(col("region") == region)
    trip_count = count("datetime").alias("trips")
    return (
        filter_valid_points(region_trips, "origin")
        .where(is_in_lon_range & col("origin_lat").between(south, north))
        .agg(trip_count, count_distinct(week_start("datetime")).alias("active_weeks"))
        .transform(_with_weekly_average, trips)
    )


def area_flows(trips: DataFrame, boxes: DataFrame, kind: str = "district") -> DataFrame:
    """Count trips between boxes of a ``kind``, with ``return_trips`` and share of the origin total."""
    grid = BoxGrid(boxes.where(col("kind") == kind), "area_id")
    routes = filter_valid_points(trips).select(*ROUTE_COLUMNS)
    origin_matches = grid.join(routes, "origin").withColumnRenamed(
        "area_id", "from_area_id"
    )
    flows = (
        grid.join(origin_matches, "destination")
        .groupBy("from_area_id", col("area_id").alias("to_area_id"))
        .agg(count("*").alias("trips"))
    )
    area_cols = ("from_area_id", "to_area_id")
    trip_count = col("trips")
    bidirectional_count = F.sum(trip_count).over(
        Window.partitionBy(least(*area_cols), greatest(*area_cols))
    )
    is_same_area = col("from_area_id") == col("to_area_id")
    return flows.withColumns(
        {
            "return_trips": when(is_same_area, trip_count).otherwise(
                bidirectional_count - trip_count
            ),
            "share": trip_count
            / F.sum(trip_count).over(Window.partitionBy("from_area_id")),
        }
    )


def region_mismatches(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Find trips whose origin lies only in other regions' city boxes, with the first matching box.

    ``problem`` is ``missing`` for a null region, ``spelling`` if it differs from the suggested
    region only in case or leading/trailing spaces, and ``elsewhere`` otherwise.
    """
    cities = boxes.where((col("kind") == "city") & isnotnull("region"))
    grid = BoxGrid(cities, "area_id", col("region").alias("suggested_region"))
    trip_region = col("region")
    suggested_region = col("suggested_region")
    origins = filter_valid_points(trips, "origin").select(
        "id", "region", "origin_lon", "origin_lat"
    )
    # Nearly all trips are labelled correctly, so anti-joining first keeps the aggregation small.
    candidates = grid.join(
        origins, "origin", "left_anti", also=trip_region == suggested_region
    )
    mismatches = grid.join(candidates, "origin").drop("origin_lon", "origin_lat")
    problem = (
        when(trip_region.isNull(), "missing")
        .when(lower(trim(trip_region)) == lower(trim(suggested_region)), "spelling")
        .otherwise("elsewhere")
    )
    return keep_first(mismatches, ["id"], ["area_id"]).withColumn("problem", problem)


def swapped_axes(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Find trip endpoints that lie in a city box of their region only with lon and lat swapped.

    Returns the trip, the ``side`` and the corrected ``lon`` and ``lat``.
    """
    grid = BoxGrid(
        boxes.where(col("kind") == "city"), col("region").alias("box_region")
    )
    endpoint_structs = [
        struct(
            lit(side).alias("side"),
            col(f"lat_{side}").alias("first"),
            col(f"long_{side}").alias("second"),
        )
        for side in SIDES
    ]
    first, second = (col(name).try_cast("double") for name in ("first", "second"))
    coord_cols = {
        "given_lon": first,
        "given_lat": second,
        "fixed_lon": second,
        "fixed_lat": first,
    }
    endpoints = (
        trips.select("id", *LABELS, inline(array(*endpoint_structs)))
        .where(is_valid_lon_lat(col("second"), col("first")))
        .withColumns(coord_cols)
    )
    is_same_region = col("region") == col("box_region")
    swap_candidates = grid.join(endpoints, "fixed", "left_semi", is_same_region)
    return grid.join(swap_candidates, "given", "left_anti", is_same_region).select(
        "id",
        "side",
        *LABELS,
        col("fixed_lon").alias("lon"),
        col("fixed_lat").alias("lat"),
    )


def run_weekly_average_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the warehouse's trips per week in every bounding box."""
    return weekly_average_by_box(*_read_trips_and_boxes(spark, data_dir))


def run_weekly_average_in_area(
    spark: SparkSession,
    data_dir: str,
    west: float = -180,
    south: float = -90,
    east: float = 180,
    north: float = 90,
    region: str | None = None,
) -> DataFrame:
    """Average the trips per week in an area given by coordinates, a region or both."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return weekly_average_in_area(trips, (west, south, east, north), region)


def run_area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix for districts."""
    return area_flows(*_read_trips_and_boxes(spark, data_dir))


def run_region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose region label does not match their origin."""
    return region_mismatches(*_read_trips_and_boxes(spark, data_dir))


def run_swapped_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points with swapped longitude and latitude and return the corrected coordinates."""
    return swapped_axes(*_read_trips_and_boxes(spark, data_dir))


def _with_weekly_average(totals: DataFrame, trips: DataFrame) -> DataFrame:
    *leading_cols, active_weeks_col = totals.columns
    averages = totals.select(
        *leading_cols, weeks_covered(trips).alias("weeks"), active_weeks_col
    )
    return averages.withColumn("avg_per_week", try_divide("trips", "weeks")).fillna(0)


def _read_trips_and_boxes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "trips_ldw"), read_input(
        spark, data_dir, "area_boxes"
    )
