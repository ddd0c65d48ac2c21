"""Checks for late-arriving records, datasource gaps and daily volume outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    sort_array,
    when,
)

from tripyard.functions.clock import (
    DAY,
    SECOND,
    to_calendar_date,
    period_index,
    seconds_between,
    week_start,
)
from tripyard.operators.cleaning import filter_valid_datetimes
from tripyard.operators.counting import filter_countable_trips, fill_gaps
from tripyard.operators.joins import lookup_join
from tripyard.operators.percentiles import summarize_with_percentiles
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import measure

DAY_SECONDS = DAY // SECOND


def late_arrivals(records: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize the lag from trip time to arrival time per datasource, with exact percentiles.

    ``ahead`` counts records timestamped after their arrival, and ``past_week`` counts those that
    arrived after the trip's week had ended.
    """
    arrivals = measure(files.select("file_id", "arrived_at"))
    lags = lookup_join(
        filter_valid_datetimes(records), arrivals, ["file_id"], census=records
    ).select(
        "datasource",
        seconds_between(col("datetime"), col("arrived_at")).alias("lag"),
        (to_calendar_date("datetime") < week_start("arrived_at")).alias("is_past_week"),
    )
    lag = col("lag")
    count_conditions = {
        "records": lit(True),
        "ahead": lag < 0,
        "over_a_day": lag > DAY_SECONDS,
        "past_week": col("is_past_week"),
    }
    aggregations = {
        name: (F.sum, condition.cast("int"))
        for name, condition in count_conditions.items()
    }
    aggregations["max_lag_s"] = (F.max, lag)
    percentiles = {"median_lag_s": 50, "p95_lag_s": 95}
    summary = summarize_with_percentiles(
        lags, ["datasource"], "lag", percentiles, aggregations
    )
    return summary.select("datasource", *count_conditions, *percentiles, "max_lag_s")


def find_datasource_gaps(
    trips: DataFrame, gap_threshold_s: int = DAY_SECONDS
) -> DataFrame:
    """Find gaps longer than ``gap_threshold_s`` between a datasource's consecutive trips.

    An ongoing gap has a null ``resumed_at`` and is measured to the latest trip of any datasource.
    Trips are pre-aggregated to the min and max timestamp per time bucket; buckets are too short to
    contain such a gap.
    """
    dated_trips = trips.where(isnotnull("datetime"))
    time_bucket = period_index("datetime", max(gap_threshold_s, 1) * SECOND)
    bucket_bounds = (
        dated_trips.where(isnotnull("datasource"))
        .groupBy("datasource", time_bucket)
        .agg(F.min("datetime").alias("first"), F.max("datetime").alias("silent_from"))
    )
    resumed_at = lead("first").over(Window.partitionBy("datasource").orderBy("first"))
    latest_datetime = dated_trips.agg(F.max("datetime")).scalar()
    gap = seconds_between(col("silent_from"), coalesce("resumed_at", latest_datetime))
    return (
        bucket_bounds.select(
            "datasource", "silent_from", resumed_at.alias("resumed_at")
        )
        .withColumn("gap_s", gap)
        .where(col("gap_s") > gap_threshold_s)
    )


def daily_volume_outliers(
    trips: DataFrame,
    lookback_weeks: int = 8,
    min_difference: int = 3,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Find days when a region's trip count deviates from its median for that weekday.

    The ``baseline`` median covers the previous ``lookback_weeks``, and days without trips count as
    0. A day is flagged if it differs from the baseline by at least ``min_difference`` trips and by
    more than ``min_ratio`` times the baseline.
    """
    by_day = filter_countable_trips(trips).groupBy(
        "region", to_calendar_date("datetime").alias("day")
    )
    daily_counts = fill_gaps(
        by_day.agg(count("*").alias("trips")), "day", 1, reach=7 * lookback_weeks
    )
    region_window = Window.partitionBy("region").orderBy("day")
    lagged_counts = (
        F.lag("trips", 7 * weeks_ago).over(region_window)
        for weeks_ago in range(1, lookback_weeks + 1)
    )
    history = col("history")
    baseline = col("baseline")
    deviation = col("trips") - baseline
    return (
        daily_counts.withColumn("history", sort_array(array(*lagged_counts)))
        .where(history[0].isNotNull())
        .withColumn(
            "baseline",
            (history[(lookback_weeks - 1) // 2] + history[lookback_weeks // 2]) / 2,
        )
        .where(
            (F.abs(deviation) >= min_difference)
            & (F.abs(deviation) > baseline * min_ratio)
        )
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("history")
    )


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each datasource."""
    records = read_input(spark, data_dir, "raw_trips")
    return late_arrivals(records, read_input(spark, data_dir, "drop_files"))


def run_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in which a datasource reported no trips."""
    return find_datasource_gaps(read_input(spark, data_dir, "trips_ldw"))


def run_daily_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose volume suggests duplicate loads or missing files."""
    return daily_volume_outliers(read_input(spark, data_dir, "trips_ldw"))
