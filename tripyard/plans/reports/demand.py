"""Demand reports: dashboard totals, hour-of-week profiles and peak periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    hour,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from tripyard.functions.clock import SECOND, to_calendar_date, epoch_micros, month_start
from tripyard.functions.keys import any_null, floor_div
from tripyard.operators.counting import filter_countable_trips
from tripyard.operators.joins import lookup_join
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize_with_metrics

_HOURS_PER_WEEK = 7 * 24


def dashboard_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, exact distinct origins and latest time by region, datasource and month.

    All subtotals are included. The ``all_*`` flags distinguish a rolled-up dimension from a null
    value. The cube expands its input eightfold. Most origins occur in only one region, datasource
    and month, so they count once in each subtotal and are pre-aggregated to a count before the cube.
    """
    origin_cols = ("lat_origin", "long_origin")
    grouping_flags = {
        "all_regions": "region",
        "all_sources": "datasource",
        "all_months": "month",
    }
    aggregations = F.sum("trips").alias("trips"), F.max("latest").alias("latest")
    is_single_group = ~any_null(origin_cols) & (
        count("*").over(Window.partitionBy(*origin_cols)) == 1
    )
    shared_origin_cols = (
        when(~col("is_lone"), col(name)).alias(name) for name in origin_cols
    )
    pre_aggregated = (
        trips.withColumn("month", month_start("datetime"))
        .groupBy(*grouping_flags.values(), *origin_cols)
        .agg(count("*").alias("trips"), F.max("datetime").alias("latest"))
        .withColumn("is_lone", is_single_group)
        .groupBy(*grouping_flags.values(), *shared_origin_cols)
        .agg(*aggregations, count_if("is_lone").alias("lone_origins"))
    )
    totals = pre_aggregated.cube(*grouping_flags.values()).agg(
        *((grouping(name) == 1).alias(flag) for flag, name in grouping_flags.items()),
        *aggregations,
        (count_distinct(*origin_cols) + F.sum("lone_origins")).alias("origins"),
    )
    return totals.select(
        *grouping_flags, *grouping_flags.values(), "trips", "origins", "latest"
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Return each region's trips and ``share`` for all 168 hours of the week (Monday is 1)."""
    hour_of_week = weekday(to_calendar_date("datetime")) * 24 + hour("datetime")
    region_counts = (
        filter_countable_trips(trips)
        .groupBy("region", hour_of_week.alias("slot"))
        .count()
        .groupBy("region")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    hourly_slots = region_counts.withColumn(
        "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    )
    trip_count = coalesce(try_element_at("counts", "slot"), lit(0))
    return hourly_slots.select(
        "region",
        (col("slot") / 24 + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("hour"),
        trip_count.alias("trips"),
        (trip_count / col("total")).alias("share"),
    )


def busiest_hour(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Find each region's busiest sliding window of ``minutes``, choosing the earliest on ties.

    Windows start at a trip's timestamp. Timestamps are assigned to buckets one window long and
    replicated to the previous bucket, so each bucket can count its own windows as the difference of
    two running totals. This limits skew by spreading a busy region over one partition per bucket.
    """
    window_micros = minutes * 60 * SECOND
    countable_trips = filter_countable_trips(trips)
    timestamp_counts = (
        countable_trips.groupBy("region", "datetime")
        .count()
        .withColumn("at", epoch_micros("datetime"))
    )
    time_bucket = floor_div(col("at"), window_micros)
    replicated = timestamp_counts.withColumn(
        "block", explode(array(time_bucket, time_bucket - 1))
    )

    bucket_window = Window.partitionBy("region", "block").orderBy("at")
    count_before_end = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, window_micros - 1)
    )
    count_before_start = F.sum("count").over(bucket_window) - col("count")
    window_counts = replicated.withColumn(
        "trips", count_before_end - count_before_start
    ).where(col("block") == time_bucket)
    peak = F.min(struct(-col("trips"), "datetime", "trips"))
    region_peaks = window_counts.groupBy("region").agg(
        peak["datetime"].alias("span_start"), peak["trips"].alias("trips")
    )

    start = col("span_start")
    end = start + make_dt_interval(mins=lit(minutes))
    is_in_peak = (col("datetime") >= start) & (col("datetime") < end)
    return (
        lookup_join(
            countable_trips,
            materialize_with_metrics(region_peaks),
            ["region"],
            also=is_in_peak,
        )
        .groupBy("region", "span_start", "trips")
        .agg(count_distinct("datasource").alias("datasources"))
    )


def run_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's table of totals and subtotals."""
    return dashboard_totals(read_input(spark, data_dir, "trips_ldw"))


def run_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each region's demand by weekday and hour."""
    return hourly_profile(read_input(spark, data_dir, "trips_ldw"))


def run_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window in each region."""
    return busiest_hour(read_input(spark, data_dir, "trips_ldw"))
