"""Checks for invalid records, malformed files and inconsistent labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    length,
    lower,
    struct,
    trim,
    when,
)

from tripyard.functions.clock import TIMESTAMP_PATTERN
from tripyard.functions.keys import all_of
from tripyard.functions.points import is_well_formed_point
from tripyard.functions.repairs import repaired_fields
from tripyard.functions.rules import warning_rules, load_rules
from tripyard.operators.cleaning import split_valid_invalid, with_problem
from tripyard.operators.csv_lines import BODY_CLASSES, classify_lines
from tripyard.operators.locating import SIDES
from tripyard.operators.merging import append_new_records
from tripyard.schemas import (
    ARRIVAL_ORDER,
    LABELS,
    RECORD_FIELDS,
    RECORDS_SCHEMA,
    STRING,
    schema,
)
from tripyard.sources.inputs import read_input
from tripyard.sources.literals import create_literal_df
from tripyard.sources.scratch import materialize
from tripyard.sources.warehouse import Warehouse


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and violated ``rule``, with a ``blocks_load`` flag."""
    blocking_rules = load_rules()
    rules = {**blocking_rules, **warning_rules()}
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        records.select(*ARRIVAL_ORDER, explode(violations).alias("rule"))
        .where(isnotnull("rule"))
        .withColumn("blocks_load", col("rule").isin(*blocking_rules))
    )


def quarantine_bad_trips(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Append each record, unchanged, to either ``accepted`` or the quarantine table.

    Writes are idempotent, keyed by file and line, so inputs may overlap and a rerun after a failure
    completes both writes without duplicates. Returns the result of ``find_rule_violations``.
    """
    valid_records, invalid_records = split_valid_invalid(
        with_problem(records, load_rules())
    )
    append_new_records(warehouse.quarantine, invalid_records)
    append_new_records(warehouse.table("accepted", RECORDS_SCHEMA), valid_records)
    return find_rule_violations(records)


def repair_records(records: DataFrame) -> DataFrame:
    """Normalize non-standard timestamps and points, returning only the records that changed.

    ``repaired`` lists the changed fields, and ``problem`` is any error that still blocks the load.
    This previews ``Layout.with_repairs`` and also accepts rows from a quarantine table.
    """
    repairs = repaired_fields()
    changed_fields = (
        when(col(name) != col(f"delivered.{name}"), name) for name in repairs
    )
    is_well_formed = all_of(
        is_well_formed_point(col(f"{side}_coord")) for side in SIDES
    )
    is_well_formed &= col("datetime").rlike(TIMESTAMP_PATTERN)
    normalized = materialize(
        records.where(~is_well_formed)
        .withColumn("delivered", struct(*repairs))
        .withColumns(repairs)
        .select(
            *ARRIVAL_ORDER,
            *RECORD_FIELDS,
            concat_ws(",", *changed_fields).alias("repaired"),
        )
    )
    return with_problem(normalized.where(col("repaired") != ""), load_rules())


def check_csv_files(lines: DataFrame) -> DataFrame:
    """Report each CSV object's header field count, missing columns and line counts by class."""
    header_cols = ["header_fields", *(f"{name}_at" for name in RECORD_FIELDS)]
    class_counts = [
        count_if(col("line_class") == name).alias(name) for name in BODY_CLASSES
    ]
    missing_fields = (when(col(f"{name}_at") == 0, name) for name in RECORD_FIELDS)
    return (
        classify_lines(lines, "object_key")
        .groupBy("object_key", *header_cols)
        .agg(*class_counts)
        .withColumn("missing_columns", concat_ws(",", *missing_fields))
        .select("object_key", "header_fields", "missing_columns", *BODY_CLASSES)
    )


def profile_records(records: DataFrame) -> DataFrame:
    """Profile each record field: null count, exact distinct count, min/max length and mode."""
    value_counts = (
        records.unpivot([], RECORD_FIELDS, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # A placeholder row with a null count keeps each field in the result when the input is empty.
    field_rows = [[name] for name in RECORD_FIELDS]
    placeholders = create_literal_df(
        records.sparkSession, field_rows, schema(column_name=STRING)
    )
    sort_key = struct((-col("count")).alias("rarity"), "text")
    most_frequent = F.min(when(isnotnull("text"), sort_key))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(isnull("text"), col("count"))).alias("nulls"),
            count("text").alias("distinct_values"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
        .fillna(0, ["records", "nulls"])
    )


def find_label_variants(trips: DataFrame) -> DataFrame:
    """Find region and datasource variants that differ only in case or leading/trailing spaces.

    Such variants split groups in every report. ``canonical`` is the most frequent spelling, with
    ties broken by ascending sort order.
    """
    spelling_counts = (
        trips.unpivot([], LABELS, "column_name", "spelling")
        .where(isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("trips"))
    )
    label_window = Window.partitionBy("column_name", lower(trim("spelling")))
    canonical = first("spelling").over(label_window.orderBy(desc("trips"), "spelling"))
    return spelling_counts.withColumn("canonical", canonical).where(
        "spelling != canonical"
    )


def run_quarantine_bad_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all raw records and list every rule violation."""
    records = read_input(spark, data_dir, "raw_trips")
    return quarantine_bad_trips(Warehouse(spark, output_dir), records)


def run_repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw timestamps and points that use a non-standard format."""
    return repair_records(read_input(spark, data_dir, "raw_trips"))


def run_check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every file in the bucket for header drift and malformed lines."""
    return check_csv_files(read_input(spark, data_dir, "csv_lines"))


def run_profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw input columns."""
    return profile_records(read_input(spark, data_dir, "raw_trips"))


def run_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the warehouse's region and datasource variants to their canonical spelling."""
    return find_label_variants(read_input(spark, data_dir, "trips_ldw"))
