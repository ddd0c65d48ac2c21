"""Approximate reports that use fixed-size sketches to avoid shuffling the full dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tripyard.functions.clock import month_start
from tripyard.functions.keys import key_hash
from tripyard.operators.cleaning import filter_valid_datetimes
from tripyard.operators.joins import lookup_join
from tripyard.operators.locating import SIDES, filter_valid_points, route_distance_km
from tripyard.schemas import DATE, RECORD_KEY, STRING, schema
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize_with_metrics
from tripyard.sources.warehouse import Warehouse

TRIP_SKETCHES_SCHEMA = schema(region=STRING, month=DATE, sketch=BinaryType())

# 2**14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error under 1%.
_LOG_BUCKETS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_PARTITIONS_PER_SKETCH = 512


def trip_sketches(records: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct trips per region and month, mergeable across batches."""
    return (
        filter_valid_datetimes(records.where(isnotnull("region")))
        .groupBy("region", month_start("datetime").alias("month"))
        .agg(hll_sketch_agg(key_hash(RECORD_KEY), _LOG_BUCKETS).alias("sketch"))
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips by region and month, by region (null month) and overall (both null)."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("trips_estimate")
    return sketches.rollup("region", "month").agg(estimate)


def approx_distance_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate trip distance percentiles and the exact trip count for each region."""
    quantiles = [percentile / 100 for percentile in percentiles]
    region_stats = (
        filter_valid_points(trips.where(isnotnull("region")))
        .groupBy("region")
        .agg(
            count("*").alias("trips"),
            percentile_approx(route_distance_km(), quantiles, _QUANTILE_ACCURACY).alias(
                "km"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    exploded = region_stats.select(
        "region", "trips", inline(arrays_zip("percent", "km"))
    )
    return exploded.select("region", "percent", "trips", "km")


def find_frequent_points(
    records: DataFrame, threshold_divisor: int = 1_000
) -> DataFrame:
    """Find points that make up at least ``1 / threshold_divisor`` of origins or of destinations.

    Frequent-items sketches select the candidates and a second scan counts only those, so the long
    tail of points is never shuffled. Each sketch covers a few hundred input partitions; a point
    that is frequent overall must be frequent in at least one of these groups.
    """
    points = (
        records.select(*(col(f"{side}_coord").alias(side) for side in SIDES))
        .unpivot([], SIDES, "side", "point")
        .where(isnotnull("point"))
        .withColumn("hash", xxhash64("point"))
    )
    # Tracking 10x the maximum number of frequent items keeps count error under half the threshold.
    sketch = call_function(
        "approx_top_k", "hash", lit(2 * threshold_divisor), lit(10 * threshold_divisor)
    )
    candidates = (
        points.withColumn(
            "stretch", floor(spark_partition_id() / _PARTITIONS_PER_SKETCH)
        )
        .groupBy("side", "stretch")
        .agg(sketch.alias("commonest"), count("*").alias("total"))
        .select("side", "total", inline("commonest"))
        .where(col("count") * threshold_divisor >= col("total"))
        .select("side", col("item").alias("hash"), lit(True).alias("is_candidate"))
        .distinct()
    )
    # Group non-candidates under a null key so the same scan also yields each side's total.
    record_count = col("records_estimate")
    return (
        lookup_join(
            points, materialize_with_metrics(candidates), ["side", "hash"], "left"
        )
        .groupBy("side", when(col("is_candidate"), col("point")).alias("point"))
        .agg(count("*").alias("records_estimate"))
        .withColumn("total", F.sum(record_count).over(Window.partitionBy("side")))
        .where(isnotnull("point") & (record_count * threshold_divisor >= col("total")))
        .drop("total")
    )


def run_approx_distinct_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append sketches of the raw records to ``trip_sketches`` and estimate from that table alone."""
    table = Warehouse(spark, output_dir).table("trip_sketches", TRIP_SKETCHES_SCHEMA)
    table.append(trip_sketches(read_input(spark, data_dir, "raw_trips")))
    return estimate_distinct_trips(table.read())


def run_approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip distance per region."""
    return approx_distance_quantiles(read_input(spark, data_dir, "trips_ldw"))


def run_hot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent exact points in the feed, such as taxi stands and device defaults."""
    return find_frequent_points(read_input(spark, data_dir, "raw_trips"))
