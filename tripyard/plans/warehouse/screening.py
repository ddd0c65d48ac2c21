"""Bloom filter checks for possibly loaded trips, without scanning the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripyard.functions.keys import any_null
from tripyard.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from tripyard.schemas import TRIP_KEY
from tripyard.sources.inputs import read_input
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse


def key_filter_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the Bloom filter of the warehouse's trip keys."""
    return warehouse.table("trip_key_filter", FILTER_SCHEMA)


def rebuild_key_filter(warehouse: Warehouse, trips: DataFrame) -> None:
    """Rebuild ``key_filter_table`` from the loaded trips, using at most 2.5 bytes per trip."""
    keyed_trips = trips.where(~any_null(TRIP_KEY))
    key_filter_table(warehouse).replace(
        build_filter(keyed_trips, TRIP_KEY, capacity=trips.count())
    )


def screen_trips(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return ``maybe_known`` for each staged id, using only ``key_filter_table``.

    False means the trip is definitely new. True may be a false positive.
    """
    probed = probe_filter(
        staged, TRIP_KEY, key_filter_table(warehouse).read(), "passes"
    )
    return probed.select(
        "id", (col("passes") & ~any_null(TRIP_KEY)).alias("maybe_known")
    )


def run_approx_known_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a Bloom filter of the warehouse's keys and check the staged batch against it."""
    warehouse = Warehouse(spark, output_dir)
    rebuild_key_filter(warehouse, read_input(spark, data_dir, "trips_ldw"))
    return screen_trips(warehouse, read_input(spark, data_dir, "trips_stg"))
