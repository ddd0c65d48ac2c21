"""Split raw records into chunks, write the chunks to files and load those into staging."""

import logging
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tripyard.functions.clock import to_calendar_date
from tripyard.functions.rules import first_failed_rule, width_rules
from tripyard.operators.cleaning import (
    DEFAULT_CHUNK_SIZE,
    chunk_index,
    deduplicate_within_chunks,
    parse_trips,
)
from tripyard.operators.counting import count_by_week
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import with_position
from tripyard.plans.ingest.status import drop_files_with_bad_times
from tripyard.schemas import (
    ARRIVAL_ORDER,
    LONG,
    STRING,
    TRIP_VALUES_SCHEMA,
    WEEKLY_VALUES_SCHEMA,
    schema,
)
from tripyard.sources.csv_files import publish_csv, read_csv
from tripyard.sources.inbox import Claim, Inbox
from tripyard.sources.inputs import read_input
from tripyard.sources.lines import file_id_of
from tripyard.sources.scratch import Stored, measure
from tripyard.sources.storage import Storage, generate_unique_name
from tripyard.sources.warehouse import Warehouse

# Substring of a chunk's label or file name that identifies weekly counts.
WEEKLY_FILE_MARKER = "week_of_year_by_area"

CHUNK_KEY_SCHEMA = schema(file_id=LONG, chunk_no=LONG)
TRIP_CHUNKS_SCHEMA = schema(CHUNK_KEY_SCHEMA, TRIP_VALUES_SCHEMA, label=STRING)
WEEKLY_CHUNKS_SCHEMA = schema(CHUNK_KEY_SCHEMA, WEEKLY_VALUES_SCHEMA, label=STRING)
# file_id is the source file's id, or the negated chunk file id if the rows have no source file id.
REJECTED_FILES_SCHEMA = schema(file_id=LONG, bad_rows=LONG, error=STRING)

_TRIP_FILES = "trips.parquet"
_WEEKLY_FILES = f"trips_df_{WEEKLY_FILE_MARKER}.parquet"
_VISIBLE_FILES = r"([^/._][^/]*/)*[^/._][^/]*"

log = logging.getLogger(__name__)


def split_into_chunks(
    records: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Number records from 0 in arrival order and assign fixed-size chunks that may span files."""
    numbered_df = with_position(records.select(*ARRIVAL_ORDER), ARRIVAL_ORDER)
    return numbered_df.withColumn("chunk_no", chunk_index(col("position"), chunk_size))


def write_chunk_files(
    warehouse: Warehouse,
    records: DataFrame,
    files: DataFrame,
    chunk_dir: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Write the records of the listed files as cleaned chunks and per-chunk weekly counts.

    Both outputs are published together to ``<chunk_dir>/consume/chunks`` for ``stage_chunk_files``,
    replacing any unconsumed chunks. Each row has its file id, its chunk number and a label built
    from the file name, arrival date and chunk number, so files with the same name and date never
    collide. Returns a ``trips`` and a ``weekly`` row per chunk, with row counts read back from the
    output.
    """
    spark = warehouse.spark
    run_id = generate_unique_name()
    temp_dir = f"{chunk_dir}/_drafts/{run_id}"
    target_dir = f"{chunk_dir}/consume/chunks"
    file_info = measure(
        files.select(
            "file_id",
            regexp_replace("file_name", r"\.csv\z", "").alias("stem"),
            date_format(to_calendar_date("arrived_at"), "MM_dd_yyyy").alias("arrival"),
        )
    )
    trips_label = _label()
    weekly_label = _label(f"df_{WEEKLY_FILE_MARKER}")

    matched_df = lookup_join(
        records, file_info.select("file_id"), ["file_id"], "left_semi"
    )
    cleaned_df = parse_trips(
        deduplicate_within_chunks(
            drop_files_with_bad_times(warehouse, matched_df), chunk_size
        )
    )
    labelled_df = lookup_join(
        cleaned_df, file_info, ["file_id"], census=records
    ).withColumn("label", trips_label)
    labelled_df.select(*TRIP_CHUNKS_SCHEMA.names).write.parquet(
        f"{temp_dir}/{_TRIP_FILES}"
    )
    trips = spark.read.schema(TRIP_CHUNKS_SCHEMA).parquet(f"{temp_dir}/{_TRIP_FILES}")
    counts = lookup_join(
        count_by_week(trips, *CHUNK_KEY_SCHEMA.names),
        file_info,
        ["file_id"],
        census=trips,
    )
    counts = counts.withColumn("label", weekly_label).select(
        *WEEKLY_CHUNKS_SCHEMA.names
    )
    counts.write.parquet(f"{temp_dir}/{_WEEKLY_FILES}")
    Storage(spark, chunk_dir).swap_in(
        temp_dir, target_dir, f"{chunk_dir}/_previous/{run_id}"
    )

    trips = spark.read.schema(TRIP_CHUNKS_SCHEMA).parquet(f"{target_dir}/{_TRIP_FILES}")
    weekly_counts = spark.read.schema(WEEKLY_CHUNKS_SCHEMA).parquet(
        f"{target_dir}/{_WEEKLY_FILES}"
    )
    trip_sizes = trips.groupBy(*CHUNK_KEY_SCHEMA.names).agg(count("*").alias("trips"))
    weekly_sizes = weekly_counts.groupBy(*CHUNK_KEY_SCHEMA.names).agg(
        count("*").alias("weekly")
    )
    chunk_sizes = trip_sizes.join(weekly_sizes, CHUNK_KEY_SCHEMA.names, "left").fillna(
        0, ["weekly"]
    )
    summary_structs = [
        struct(
            lit(kind).alias("kind"), label.alias("label"), col(kind).alias("row_count")
        )
        for kind, label in (("trips", trips_label), ("weekly", weekly_label))
    ]
    chunk_summary = lookup_join(chunk_sizes, file_info, ["file_id"], census=trips)
    return chunk_summary.select(
        *CHUNK_KEY_SCHEMA.names, inline(array(*summary_structs))
    )


def clean_chunks_to_csv(
    warehouse: Warehouse, records: DataFrame, chunk_size: int
) -> DataFrame:
    """Clean files chunk by chunk, publish them as CSV in ``clean_chunks`` and read the result back.

    Files with an invalid timestamp are skipped and recorded in the ``failed_files`` table.
    """
    csv_schema = schema(CHUNK_KEY_SCHEMA, TRIP_VALUES_SCHEMA)
    cleaned_df = parse_trips(
        deduplicate_within_chunks(
            drop_files_with_bad_times(warehouse, records), chunk_size
        )
    )
    csv_dir = publish_csv(
        cleaned_df.select(*csv_schema.names), f"{warehouse.path}/clean_chunks"
    )
    return read_csv(warehouse.spark.read, csv_dir, csv_schema)


def stage_chunk_files(warehouse: Warehouse, chunk_dir: str) -> DataFrame:
    """Overwrite the staging tables with the Parquet files in ``<chunk_dir>/consume``.

    Files or directories of part files with ``week_of_year_by_area`` in their name are loaded as
    weekly counts, and all others as trips. If a string exceeds its length limit, all rows with that
    ``file_id`` (or the whole chunk file, if it has no such column) are excluded from both tables
    and reported in ``refused_files``. Chunk files are archived with the prefix ``processed_``.

    If an earlier load was staged but not archived, this run completes it and leaves newer files for
    the next run. Returns both staging tables, combined by ``union_trips_and_counts``.
    """
    inbox = _chunk_inbox(warehouse.spark, chunk_dir)
    pending_tags = inbox.unfinished()
    is_staged = pending_tags and warehouse.staged_trips.loaded(pending_tags[-1])
    claims = list(islice(inbox.claims(), len(pending_tags) if is_staged else None))
    if not is_staged:
        warehouse.staged_trips.clear()
        warehouse.staged_weekly_counts.clear()
    if claims:
        rejected_files = _stage_claims(warehouse, claims)
    for claim in claims:
        rejected_ids = claim.files.select((-col("file_id")).alias("file_id")).join(
            rejected_files.rows, "file_id"
        )
        inbox.archive(
            claim,
            (
                {-row.file_id for row in rejected_ids.collect()}
                if rejected_files.count
                else ()
            ),
        )
    trips = warehouse.staged_trips.read().drop("file_id")
    return union_trips_and_counts(trips, warehouse.staged_weekly_counts.read())


def union_trips_and_counts(trips: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Union trips and weekly counts, adding a ``target`` column to distinguish them."""
    weekly_counts = weekly_counts.withColumn("target", lit("trips_by_area"))
    trips = trips.select(lit("trips").alias("target"), "*")
    return trips.unionByName(weekly_counts, allowMissingColumns=True)


def run_chunk_split(
    spark: SparkSession, data_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Number all raw records and split them into fixed-size chunks."""
    return split_into_chunks(read_input(spark, data_dir, "raw_trips"), chunk_size)


def run_write_chunk_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every source file as labelled Parquet chunks of 10,000 records."""
    records = read_input(spark, data_dir, "raw_trips")
    files = read_input(spark, data_dir, "drop_files")
    warehouse = Warehouse(spark, output_dir)
    return write_chunk_files(warehouse, records, files, f"{warehouse.path}/chunks")


def run_chunks_to_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every source file as chunk files and load them into both staging tables."""
    warehouse = Warehouse(spark, output_dir)
    chunk_dir = f"{warehouse.path}/chunks"
    if _chunk_inbox(spark, chunk_dir).unfinished():
        stage_chunk_files(warehouse, chunk_dir)
    run_write_chunk_files(spark, data_dir, warehouse.path)
    return stage_chunk_files(warehouse, chunk_dir)


def run_clean_chunks_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_size: int = 10,
) -> DataFrame:
    """Clean every source file in small chunks and publish the result as CSV."""
    records = read_input(spark, data_dir, "raw_trips")
    return clean_chunks_to_csv(Warehouse(spark, output_dir), records, chunk_size)


def _chunk_inbox(spark: SparkSession, chunk_dir: str) -> Inbox:
    return Inbox(spark, chunk_dir, _VISIBLE_FILES, archive_prefix="processed_")


def _stage_claims(warehouse: Warehouse, claims: list[Claim]) -> Stored:
    """Stage all claims as one load under the last claim's tag and return the rejected files."""
    tag = claims[-1].tag
    file_name = col("_metadata.file_name")

    def read_and_validate(value_schema: StructType, file_filter: Column) -> DataFrame:
        # The file name filter is pushed down to the file listing, so other files are never opened.
        reader = warehouse.spark.read.schema(schema(value_schema, file_id=LONG))
        df = reader.parquet(*(claim.folder for claim in claims)).where(file_filter)
        error = when(
            lit(warehouse.check_widths),
            first_failed_rule(width_rules(value_schema.names)),
        )
        file_id = coalesce("file_id", -file_id_of(file_name))
        return df.withColumns({"file_id": file_id, "problem": error})

    trips = read_and_validate(
        TRIP_VALUES_SCHEMA, ~file_name.contains(WEEKLY_FILE_MARKER)
    )
    weekly_counts = read_and_validate(
        WEEKLY_VALUES_SCHEMA, file_name.contains(WEEKLY_FILE_MARKER)
    )
    invalid_by_file = (
        union_trips_and_counts(trips, weekly_counts)
        .where(isnotnull("problem"))
        .groupBy("file_id")
    )
    report = invalid_by_file.agg(
        count("*").alias("bad_rows"), F.min("problem").alias("error")
    )
    table = warehouse.table("refused_files", REJECTED_FILES_SCHEMA)
    rejected_files = table.replace(report, tag).select("file_id")
    if rejected_files.count:
        log.warning(
            "%d files have over-long values; see %s", rejected_files.count, table.path
        )
        trips = lookup_join(trips, rejected_files, ["file_id"], "left_anti")
        weekly_counts = lookup_join(
            weekly_counts, rejected_files, ["file_id"], "left_anti"
        )
    warehouse.staged_trips.replace(trips, tag)
    warehouse.staged_weekly_counts.replace(weekly_counts, tag)
    return rejected_files


def _label(*markers: str) -> Column:
    return concat_ws("_", "stem", *map(lit, markers), "arrival", "chunk_no")
