"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.sources.table import Table

INPUT_TABLES = {
    "raw_trips": schemas.RECORDS_SCHEMA,
    "drop_files": schemas.DROP_FILES_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "ingest_attempts": schemas.ATTEMPTS_SCHEMA,
    "trips_stg": schemas.TRIPS_SCHEMA,
    "trips_ldw": schemas.TRIPS_SCHEMA,
    "trips_by_area_stg": schemas.WEEKLY_COUNTS_SCHEMA,
    "trips_by_area_ldw": schemas.WEEKLY_COUNTS_SCHEMA,
    "area_boxes": schemas.AREA_BOXES_SCHEMA,
}

# By default, file streams ignore files a week older than the newest, which would skip backfills.
MAX_FILE_AGE = "36500d"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named warehouse table, falling back to the file or directory ``<name>.parquet``."""
    table = Table(spark, f"{data_dir}/{name}", INPUT_TABLES[name])
    if table.exists():
        return table.read()
    return spark.read.schema(table.columns).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from the named warehouse table, falling back to ``<name>.parquet``.

    Table rows can be redelivered, e.g. after compaction, so the job must tolerate duplicates.
    """
    table = Table(spark, f"{data_dir}/{name}", INPUT_TABLES[name])
    reader = spark.readStream.schema(INPUT_TABLES[name])
    options = {"recursiveFileLookup": True, "maxFileAge": MAX_FILE_AGE}
    return reader.options(**options).parquet(
        table.path + ("" if table.exists() else ".parquet")
    )
