"""Recovery of source files whose load never completed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripyard.functions.attempts import has_succeeded
from tripyard.functions.rules import load_rules
from tripyard.operators.cleaning import validate_and_clean
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import find_new_rows
from tripyard.plans.warehouse.merge import first_sightings
from tripyard.schemas import ARRIVAL_ORDER
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, materialize_with_metrics
from tripyard.sources.warehouse import Warehouse


def resume_failed_loads(
    warehouse: Warehouse, files: DataFrame, attempts: DataFrame, records: DataFrame
) -> DataFrame:
    """Load the missing trips from files that have no successful ``load_trips`` attempt.

    Invalid records are quarantined instead of failing their file again. Key comparisons are
    null-safe and each record is quarantined only once, so the job is safe to interrupt and rerun.
    Returns counts of ``records``, ``rejected`` records and ``inserted`` trips per pending file.
    """
    successful_loads = attempts.where(has_succeeded("load_trips"))
    pending_files = materialize_with_metrics(
        find_new_rows(files.select("file_id"), successful_loads, ["file_id"])
    )
    pending_records = lookup_join(records, pending_files, ["file_id"], "left_semi")
    trips, rejected_df, validation_results = validate_and_clean(
        pending_records, load_rules()
    )

    warehouse.reject(
        find_new_rows(rejected_df, warehouse.quarantine.read(), ARRIVAL_ORDER)
    )
    new_trips = materialize(first_sightings(warehouse.trips, trips))
    warehouse.trips.append(new_trips)

    record_counts = validation_results.rows.groupBy("file_id").agg(
        count("*").alias("records"), count("problem").alias("rejected")
    )
    insert_counts = new_trips.groupBy("file_id").agg(count("*").alias("inserted"))
    report = pending_files.rows.join(record_counts, "file_id", "left").join(
        insert_counts, "file_id", "left"
    )
    return report.fillna(0)


def run_resume_failed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete the unfinished loads in a copy of the warehouse."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.copy_trips(data_dir)
    tables = ("drop_files", "ingest_attempts", "raw_trips")
    return resume_failed_loads(
        warehouse, *(read_input(spark, data_dir, name) for name in tables)
    )
