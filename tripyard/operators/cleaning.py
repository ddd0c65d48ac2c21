"""Clean raw records into trips: chunking, deduplication, validation and parsing."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from tripyard.functions.clock import parse_time
from tripyard.functions.keys import floor_div
from tripyard.functions.points import split_point
from tripyard.functions.rules import Rules, first_failed_rule
from tripyard.operators.ordering import keep_first
from tripyard.schemas import ARRIVAL_ORDER, RECORD_FIELDS, RECORD_KEY, TRIP_FIELDS
from tripyard.sources.scratch import Stored, materialize_with_metrics

# Records per chunk, by default and for warehouse loads.
DEFAULT_CHUNK_SIZE = 10_000
LOAD_CHUNK_SIZE = 100_000


class CleaningResult(NamedTuple):
    """Valid ``trips``, rejected raw records (``refused``), and each record's ``problem``."""

    trips: DataFrame
    refused: DataFrame
    verdicts: Stored


def chunk_index(offset: Column, chunk_size: int) -> Column:
    """Return the chunk index of the record at ``offset``; both are zero-based."""
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, not {chunk_size}")
    return floor_div(offset, chunk_size)


def deduplicate_records(records: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate trips within ``group_cols``, keeping the first record by file and line.

    The deduplication key is the raw text of both points and the timestamp; region and datasource
    are ignored. Adds ``copies``, the number of input records each output row represents. Malformed
    lines (non-null ``flaw``) are not trips and are all retained.
    """
    if "flaw" in records.columns and "_line" not in group_cols:
        with_line_key = records.withColumn(
            "_line", when(isnotnull("flaw"), xxhash64(*ARRIVAL_ORDER))
        )
        return deduplicate_records(with_line_key, *group_cols, "_line").drop("_line")
    # Spark groups by sorting here. Points share a prefix, so leading with a timestamp is faster.
    with_timestamp = records.withColumn(
        "_time", col("datetime").try_cast("timestamp_ntz")
    )
    order_cols = [name for name in ARRIVAL_ORDER if name not in group_cols]
    return keep_first(
        with_timestamp, ["_time", *group_cols, *RECORD_KEY], order_cols, "copies"
    ).drop("_time")


def deduplicate_within_chunks(records: DataFrame, chunk_size: int) -> DataFrame:
    """Split each file into chunks (``chunk_no``) and apply ``deduplicate_records`` to each.

    For sizes up to ``LOAD_CHUNK_SIZE``, records are partitioned by chunk, so they are sorted once
    and later per-chunk counts are pre-aggregated before their shuffle. Larger chunks are
    partitioned by trip.
    """
    chunked = records.withColumn(
        "chunk_no", chunk_index(col("line_no") - 1, chunk_size)
    )
    if chunk_size <= LOAD_CHUNK_SIZE:
        chunked = chunked.repartition("file_id", "chunk_no")
    return deduplicate_records(chunked, "file_id", "chunk_no")


def with_problem(records: DataFrame, rules: Rules) -> DataFrame:
    """Add ``problem``: the record's ``flaw``, else its first failed rule, or null if valid."""
    flaw_cols = ["flaw"] if "flaw" in records.columns else []
    return records.withColumn("problem", coalesce(*flaw_cols, first_failed_rule(rules)))


def split_valid_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and invalid DataFrames. Each record appears in exactly one."""
    is_valid = isnull("problem")
    return validated.where(is_valid).drop("problem"), validated.where(~is_valid)


def parse_trips(records: DataFrame, fix_axes: bool = False) -> DataFrame:
    """Parse the timestamp and split each point into coordinate columns, keeping other columns.

    Unparseable timestamps become null. ``lat_*`` holds a point's first coordinate, matching the
    warehouse; set ``fix_axes`` to swap the axes so that it holds the true latitude.
    """
    parsed_cols = {"datetime": parse_time("datetime")}
    for side in ("origin", "destination"):
        coords = split_point(col(f"{side}_coord"))
        parsed_cols[f"lat_{side}"], parsed_cols[f"long_{side}"] = (
            coords[::-1] if fix_axes else coords
        )
    extra_cols = [name for name in records.columns if name not in RECORD_FIELDS]
    return records.withColumns(parsed_cols).select(*extra_cols, *TRIP_FIELDS)


def validate_and_clean(records: DataFrame, rules: Rules) -> CleaningResult:
    """Validate and parse records in one pass, separating valid trips from rejected records."""
    is_invalid = isnotnull("problem")
    raw_record = when(is_invalid, struct(*RECORD_FIELDS))
    parsed = materialize_with_metrics(
        parse_trips(with_problem(records, rules).withColumn("delivered", raw_record))
    )
    extra_cols = [name for name in records.columns if name not in RECORD_FIELDS]
    trips = parsed.rows.where(~is_invalid).select(*extra_cols, *TRIP_FIELDS)
    rejected = parsed.rows.where(is_invalid).select(
        *extra_cols, "delivered.*", "problem"
    )
    return CleaningResult(trips, rejected, parsed.select(*extra_cols, "problem"))


def filter_valid_datetimes(records: DataFrame) -> DataFrame:
    """Parse ``datetime`` and drop records without a valid timestamp, leaving points unparsed."""
    return records.withColumn("datetime", parse_time("datetime")).where(
        isnotnull("datetime")
    )
