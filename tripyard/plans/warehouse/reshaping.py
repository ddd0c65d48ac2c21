"""Warehouse transformations: compaction, numeric coordinates and a star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from tripyard.functions.clock import month_start
from tripyard.operators.joins import lookup_join
from tripyard.operators.locating import ROUTE_COLUMNS, SIDES, with_coordinates
from tripyard.operators.ordering import keep_first
from tripyard.operators.surrogates import extend_lookup, with_surrogate_key
from tripyard.schemas import (
    DOUBLE,
    LABELS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    TRIP_KEY,
    TRIPS_SCHEMA,
    schema,
)
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import Stored
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

TYPED_TRIPS_SCHEMA = schema(
    id=LONG,
    region=STRING,
    datetime=TIMESTAMP_NTZ,
    datasource=STRING,
    **dict.fromkeys(ROUTE_COLUMNS, DOUBLE),
    distance_km=DOUBLE,
)
STAR_KEYS = ("region_key", "datasource_key", "origin_key", "destination_key")
STAR_FACTS_SCHEMA = schema(
    id=LONG, datetime=TIMESTAMP_NTZ, **dict.fromkeys(STAR_KEYS, LONG)
)


def compact_warehouse(table: Table) -> DataFrame:
    """Deduplicate a trip table by trip key (null-safe), keeping the row with the lowest id.

    This also compacts the small files from many loads into one directory per month. ``copies``
    holds each key's row count before deduplication. Returns the rewritten rows with their
    ``month``.
    """
    target = Table(
        table.spark, table.path, schema(TRIPS_SCHEMA, copies=LONG), monthly=True
    )
    compacted = target.replace(
        keep_first(table.read(), TRIP_KEY, ["id"], "copies")
    ).rows
    return compacted.select(
        *TRIPS_SCHEMA.names, month_start("datetime").alias("month"), "copies"
    )


def publish_typed_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write all trips to ``typed_trips`` with numeric, axis-corrected coordinates and distance."""
    return (
        warehouse.table("typed_trips", TYPED_TRIPS_SCHEMA)
        .replace(with_coordinates(trips))
        .rows
    )


@dataclass(frozen=True)
class StarSchema:
    """A trip fact table and the dimension table for each of its surrogate keys."""

    facts: DataFrame
    lookups: dict[str, Stored]

    def trips(self) -> DataFrame:
        """Join facts to dimensions, returning trips with both surrogate keys and their values."""
        joined = self.facts
        for key, dimension in self.lookups.items():
            joined = lookup_join(joined, dimension, [key], "left", census=self.facts)
        return joined.select("id", *STAR_KEYS, *TRIP_FIELDS)


def build_star_schema(warehouse: Warehouse, trips: DataFrame) -> StarSchema:
    """Write the ``star_trips`` fact table and its dimension tables.

    The dimensions are ``star_regions``, ``star_datasources`` and ``star_points``, which origins and
    destinations share. A null value, or a point with both coordinates null, has no dimension row
    and gets a null key. Dimensions are append-only, so surrogate keys are stable across runs and an
    interrupted run leaves the previous facts readable.
    """
    dimensions = {}
    for name in LABELS:
        table = warehouse.table(f"star_{name}s", schema(id=LONG, **{name: STRING}))
        dimension = extend_lookup(table, trips.select(name))
        dimensions[f"{name}_key"] = dimension.select(
            col("id").alias(f"{name}_key"), name
        )

    endpoints = [
        struct(col(f"lat_{side}").alias("lat"), col(f"long_{side}").alias("long"))
        for side in SIDES
    ]
    table = warehouse.table("star_points", schema(id=LONG, lat=STRING, long=STRING))
    points = extend_lookup(table, trips.select(inline(array(*endpoints))))
    for side in SIDES:
        coordinate_cols = [
            col(axis).alias(f"{axis}_{side}") for axis in ("lat", "long")
        ]
        dimensions[f"{side}_key"] = points.select(
            col("id").alias(f"{side}_key"), *coordinate_cols
        )

    facts = trips
    for key, dimension in dimensions.items():
        facts = with_surrogate_key(facts, dimension.rows, key)
    return StarSchema(
        warehouse.table("star_trips", STAR_FACTS_SCHEMA).replace(facts).rows, dimensions
    )


def run_compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a copy of the warehouse."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.copy_trips(data_dir)
    return compact_warehouse(warehouse.trips)


def run_typed_trip_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse's trips with numeric coordinates."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return publish_typed_trips(Warehouse(spark, output_dir), trips)


def run_trip_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse as a star schema and return the denormalized trips."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return build_star_schema(Warehouse(spark, output_dir), trips).trips()
