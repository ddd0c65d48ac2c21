"""Exporting trips to CSV in object storage or to a SQL database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripyard.functions.clock import format_time, month_label
from tripyard.functions.points import format_point
from tripyard.operators.locating import SIDES
from tripyard.schemas import (
    RECORD_FIELDS,
    RECORD_TEXT_SCHEMA,
    STRING,
    TRIPS_SCHEMA,
    schema,
)
from tripyard.session import session_settings
from tripyard.sources.csv_files import publish_csv, read_csv
from tripyard.sources.database import Database, get_session_database
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import new_scratch_path

# Keeping one writer open per month saves a task from buffering its rows to sort them by month.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def export_trips_csv(trips: DataFrame, location: str) -> DataFrame:
    """Export trips in the source CSV format to ``<location>/current/month=<yyyy-MM>``.

    ``location`` is any Hadoop URL. Trips with a null timestamp go to ``month=unknown``. A rerun
    overwrites the export. Returns the rows read back from the exported files.
    """
    point_cols = {
        f"{side}_coord": format_point(col(f"lat_{side}"), col(f"long_{side}"))
        for side in SIDES
    }
    text_cols = {
        "month": month_label("datetime"),
        "datetime": format_time("datetime"),
        **point_cols,
    }
    records = trips.withColumns(text_cols).select(*RECORD_FIELDS, "month")
    with session_settings(trips.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        path = publish_csv(
            records.hint("rebalance", "month"), location, partition_by=["month"]
        )
    exported = read_csv(
        trips.sparkSession.read, path, schema(RECORD_TEXT_SCHEMA, month=STRING)
    )
    return exported.select("month", *RECORD_FIELDS)


def append_to_database(trips: DataFrame, database: Database, table: str) -> DataFrame:
    """Append trips to a database table by column name and return the full table."""
    database.append(trips, table)
    return database.read(trips.sparkSession, table, TRIPS_SCHEMA)


def run_export_trips_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse as CSV partitioned by month."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return export_trips_csv(trips, output_dir or new_scratch_path(spark, "export"))


def run_database_append(
    spark: SparkSession, data_dir: str, table: str = "trips_stg"
) -> DataFrame:
    """Append staged trips to the database at ``spark.tripyard.jdbc.url``, or an embedded one."""
    staged = read_input(spark, data_dir, "trips_stg")
    return append_to_database(staged, get_session_database(spark), table)
