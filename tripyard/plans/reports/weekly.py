"""Trips per region and week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, lit

from tripyard.functions.clock import iso_week, iso_year, week_start, weeks_spanned
from tripyard.operators.cleaning import (
    DEFAULT_CHUNK_SIZE,
    filter_valid_datetimes,
    deduplicate_within_chunks,
)
from tripyard.operators.counting import count_by_monday, count_by_week, fill_gaps
from tripyard.sources.inputs import read_input


def weeks_covered(trips: DataFrame) -> Column:
    """Count the ISO weeks from the earliest trip to the latest, or 0 if none has a timestamp."""
    time_range = trips.agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")
    )
    week_count = weeks_spanned(week_start("first"), week_start("last"))
    return time_range.select(coalesce(week_count, lit(0))).scalar()


def weekly_average_by_region(trips: DataFrame) -> DataFrame:
    """Average each region's trips over all weeks the table spans and over its active weeks."""
    by_region = count_by_monday(trips).groupBy("region")
    return (
        by_region.agg(F.sum("trips").alias("trips"), count("*").alias("active_weeks"))
        .select("region", "trips", weeks_covered(trips).alias("weeks"), "active_weeks")
        .withColumn("avg_per_week", col("trips") / col("weeks"))
        .withColumn("avg_per_active_week", col("trips") / col("active_weeks"))
    )


def weekly_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled weekly counts per region, with weekly change and a 4-week moving average."""
    region_window = Window.partitionBy("region").orderBy("week_start")
    return fill_gaps(count_by_monday(trips), "week_start", 7).select(
        "region",
        "week_start",
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("weekofyear"),
        "trips",
        (col("trips") - lag("trips").over(region_window)).alias("change"),
        avg("trips").over(region_window.rowsBetween(-3, 0)).alias("avg_4_weeks"),
    )


def weekly_counts_per_chunk(
    records: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return partial weekly counts per file and chunk, after deduplicating within each chunk.

    Records with an invalid timestamp are skipped, so files that would fail can be inspected too.
    """
    return count_by_week(
        deduplicate_within_chunks(filter_valid_datetimes(records), chunk_size),
        "file_id",
        "chunk_no",
    )


def run_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse's trips per region and ISO week number, across all years."""
    return count_by_week(read_input(spark, data_dir, "trips_ldw"))


def run_weekly_counts_per_chunk(
    spark: SparkSession, data_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Count the raw trips per file, chunk, region and ISO week number."""
    return weekly_counts_per_chunk(read_input(spark, data_dir, "raw_trips"), chunk_size)


def run_weekly_average_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the warehouse's trips per week in each region."""
    return weekly_average_by_region(read_input(spark, data_dir, "trips_ldw"))


def run_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free weekly series per region."""
    return weekly_trend(read_input(spark, data_dir, "trips_ldw"))
