"""Warehouse recovery: restoring from an export and removing a faulty datasource."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, every, when, xxhash64

from tripyard.functions.clock import month_label
from tripyard.functions.keys import any_null
from tripyard.functions.rules import load_rules
from tripyard.operators.cleaning import (
    validate_and_clean,
    split_valid_invalid,
    parse_trips,
    with_problem,
)
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import prefilter_by_batch_keys, find_new_rows
from tripyard.operators.ordering import keep_first
from tripyard.operators.sizing import task_settings
from tripyard.plans.ingest.status import FAILED_FILES, failed_files
from tripyard.schemas import (
    ARRIVAL_ORDER,
    REJECTED_RECORDS_SCHEMA,
    STRING,
    TRIP_FIELDS,
    TRIP_KEY,
    schema,
)
from tripyard.session import session_settings
from tripyard.sources.deliveries import EXPORTED
from tripyard.sources.inputs import read_input
from tripyard.sources.lines import scan_in_fixed_splits
from tripyard.sources.scratch import scratch_scope, materialize_with_metrics
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

UNRESTORED_FILES_SCHEMA = schema(FAILED_FILES, path=STRING)

log = logging.getLogger(__name__)


def restore_from_export(warehouse: Warehouse, location: str) -> DataFrame:
    """Load the distinct rows exported to ``<location>/current`` and return the warehouse's trips.

    The export is not modified. A file with an invalid header, malformed line or invalid timestamp
    is skipped entirely and listed in ``unrestored_files``. Records that exceed length limits go to
    ``restore_quarantine``. Rows already in the warehouse are skipped using null-safe comparison, so
    a rerun only adds rows from repaired files.
    """
    spark = warehouse.spark
    export_dir = f"{location}/current"
    with scratch_scope(spark):
        lines = scan_in_fixed_splits(spark, export_dir, named_by="file_path")
        records = EXPORTED.parse(lines, file_id=xxhash64("file_name"))
        trips, rejected, parsed = validate_and_clean(records, load_rules())

        files = spark.read.load(export_dir, "binaryFile", recursiveFileLookup=True)
        paths = files.select(xxhash64("_metadata.file_path").alias("file_id"), "path")
        corrupt_files = failed_files(
            rejected.where(~col("problem").startswith("long_"))
        )
        report = warehouse.table("unrestored_files", UNRESTORED_FILES_SCHEMA)
        failed_ids = report.replace(
            corrupt_files.join(paths, "file_id", "left")
        ).select("file_id")
        if failed_ids.count:
            log.warning(
                "%d files were not restored; see %s", failed_ids.count, report.path
            )
            trips = lookup_join(trips, failed_ids, ["file_id"], "left_anti")
            rejected = lookup_join(rejected, failed_ids, ["file_id"], "left_anti")

        warehouse.table("restore_quarantine", REJECTED_RECORDS_SCHEMA).replace(rejected)
        deduped = trips.select(*TRIP_FIELDS).distinct()
        existing = warehouse.trips.read()
        with session_settings(spark, task_settings(spark, parsed.size)):
            warehouse.trips.append(
                find_new_rows(deduped, existing, TRIP_FIELDS, null_safe=True)
            )
    return warehouse.trips.read()


def withdraw_datasource(table: Table, records: DataFrame, datasource: str) -> None:
    """Delete a datasource's trips and backfill the removed keys from other datasources' records.

    Each key left with no rows is backfilled from the first valid record, by file and line, with a
    different non-null datasource. Keys containing nulls cannot be matched and are not backfilled.
    Only the affected month partitions are rewritten, in one commit, and a rerun is a no-op.
    """
    is_withdrawn = col("datasource").eqNullSafe(datasource)
    [months] = (
        table.read()
        .where(is_withdrawn)
        .agg(collect_set(month_label("datetime")))
        .first()
    )
    if not months:
        return
    trips = table.read(months)
    trips_by_key = trips.where(~any_null(TRIP_KEY)).groupBy(*TRIP_KEY)
    removed_keys = materialize_with_metrics(
        trips_by_key.agg(every(is_withdrawn).alias("is_lost")).where("is_lost")
    )

    other_records = records.where(col("datasource") != datasource)
    valid_records, _ = split_valid_invalid(with_problem(other_records, load_rules()))
    candidates = prefilter_by_batch_keys(
        parse_trips(valid_records), removed_keys.rows, TRIP_KEY, removed_keys.count
    )
    first_per_key = keep_first(candidates, TRIP_KEY, ARRIVAL_ORDER)
    replacements = first_per_key.join(
        removed_keys.rows, list(TRIP_KEY), "left_semi"
    ).select(*TRIP_FIELDS)
    remaining = trips.where(~is_withdrawn)
    table.replace(
        remaining.unionByName(replacements, allowMissingColumns=True), months=months
    )


def run_withdraw_datasource(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasource: str = "cheap_mobile",
) -> DataFrame:
    """Remove a datasource from a copy of the warehouse, keeping trips other sources also sent."""
    warehouse = Warehouse(spark, output_dir)
    previous_max_id = warehouse.copy_trips(data_dir)
    withdraw_datasource(
        warehouse.trips, read_input(spark, data_dir, "raw_trips"), datasource
    )
    old_id = when(col("id") <= previous_max_id, col("id"))
    return warehouse.trips.read().select("id", old_id.alias("old_id"), *TRIP_FIELDS)
