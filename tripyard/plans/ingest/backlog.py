"""Jobs that process a backlog of raw records in bulk."""

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripyard.functions.clock import parse_time
from tripyard.functions.rules import time_rules, unsplit_rules
from tripyard.operators.cleaning import (
    deduplicate_records,
    split_valid_invalid,
    parse_trips,
    with_problem,
)
from tripyard.operators.merging import append_new_records
from tripyard.schemas import (
    ARRIVAL_ORDER,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    schema,
)
from tripyard.sources.inputs import read_input
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

TYPED_RECORDS_SCHEMA = schema(
    id=LONG,
    region=STRING,
    origin_coord=STRING,
    destination_coord=STRING,
    datetime=TIMESTAMP_NTZ,
    datasource=STRING,
    file_id=LONG,
    line_no=LONG,
)

log = logging.getLogger(__name__)


def clean_trips(
    records: DataFrame, fix_axes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate to the first record per trip and parse its timestamp and coordinates.

    Returns the cleaned trips and the deduplicated records rejected for an invalid timestamp.
    """
    # The timestamp is part of the key, so valid and invalid records can be deduplicated separately.
    valid_df, invalid_df = split_valid_invalid(with_problem(records, time_rules()))
    deduped_df, rejected_df = (
        deduplicate_records(df).drop("copies") for df in (valid_df, invalid_df)
    )
    return parse_trips(deduped_df, fix_axes), rejected_df


def union_batches(
    loaded_df: DataFrame, staged_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Union all trips, tagged by ``layer``. Raw records are parsed, but none are dropped."""
    layers = {
        "warehouse": loaded_df,
        "staging": staged_df,
        "delivered": parse_trips(raw_df),
    }
    combined_df, *other_dfs = (
        df.withColumn("layer", lit(name)) for name, df in layers.items()
    )
    for df in other_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.select("layer", "id", *ARRIVAL_ORDER, *TRIP_FIELDS)


def raw_table(warehouse: Warehouse) -> Table:
    """Return the table of raw records with ids, parsed timestamps and unparsed coordinates."""
    return warehouse.table("trips_raw", TYPED_RECORDS_SCHEMA)


def append_raw_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Append records that satisfy the raw table's types and length limits; quarantine the rest.

    Records are keyed by file and line number, so inputs may overlap and reruns are idempotent.
    """
    valid_df, rejected_df = split_valid_invalid(with_problem(records, unsplit_rules()))
    if rejected_count := append_new_records(warehouse.quarantine, rejected_df).count:
        log.warning(
            "%d records were refused; see %s", rejected_count, warehouse.quarantine.path
        )
    append_new_records(
        raw_table(warehouse), valid_df.withColumn("datetime", parse_time("datetime"))
    )


def run_clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all raw records and quarantine those with an invalid timestamp."""
    trips, rejected_df = clean_trips(read_input(spark, data_dir, "raw_trips"))
    Warehouse(spark, output_dir).reject(rejected_df)
    return trips


def run_union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded, staged and raw trips."""
    tables = ("trips_ldw", "trips_stg", "raw_trips")
    return union_batches(*(read_input(spark, data_dir, name) for name in tables))


def run_load_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, appends: int = 2
) -> DataFrame:
    """Load all raw records into the raw table in ``appends`` batches, oldest files first."""
    warehouse = Warehouse(spark, output_dir)
    records = read_input(spark, data_dir, "raw_trips")
    min_id, max_id = records.agg(F.min("file_id"), F.max("file_id")).fillna(0).first()
    bounds = [
        min_id + (max_id - min_id + 1) * index // appends
        for index in range(appends + 1)
    ]
    for start, stop in pairwise(bounds):
        batch = records.where(col("file_id").between(start, stop - 1))
        append_raw_records(warehouse, batch)
    return raw_table(warehouse).read().drop(*ARRIVAL_ORDER)
