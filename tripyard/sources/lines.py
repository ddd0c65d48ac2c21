"""Distributed two-pass reader that assigns line numbers to CSV files.

The inbox renames files to ``<number>_<anything>`` before they are read. The numeric prefix is the
``file_id``, and files with the same id are parts of one delivery.
"""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    first,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tripyard.functions.csv_text import has_odd_quotes
from tripyard.functions.keys import floor_div
from tripyard.operators.joins import lookup_join
from tripyard.operators.sizing import repartition_by_size
from tripyard.session import session_settings
from tripyard.sources.literals import create_literal_df
from tripyard.sources.scratch import Stored, materialize_with_metrics

SPLIT_KEY = ("file_name", "split_start")
# Alternate split key after the first pass. Avoids carrying a path that may be longer than the line.
SPLIT_END_KEY = ("file_id", "last_line")
# A record spanning more lines than this is treated as an unterminated quote.
MAX_LINES_PER_RECORD = 10_000

# Spark's default open cost is 4 MiB per file. Most deliveries are far smaller, so tasks would get
# equal numbers of files, with all the large files in the first task.
_OPEN_COST_BYTES = 128 << 10
_CSV_GLOB = "*.{csv,csv.gz}"
_LINES_PER_BLOCK = 8_192
# By default, a task falls back to sort-based aggregation once it has seen 128 splits.
_SPLIT_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4_096
}


def file_id_of(path: Column) -> Column:
    """Extract the file id from a path or file name."""
    return substring_index(substring_index(path, "/", -1), "_", 1).cast("long")


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, named_by: str = "file_name"
) -> DataFrame:
    """Read the lines of all CSV files under a directory, each with its source file split.

    Set ``named_by`` to ``file_path`` if file names are not unique.
    """
    lines_df = reader.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
    )
    return lines_df.select(
        col("value").alias("line_text"),
        col("_metadata")[named_by].alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def compute_split_metadata(
    lines_df: DataFrame, file_id: Column | None = None
) -> Stored:
    """Compute the metadata needed to process each split independently (first pass).

    This includes the split's ``file_id``, its ``last_line`` number, the file's ``header``,
    ``open_line`` (the first line of a quoted value still open at the start of the split), and
    ``has_breaks`` (whether any line in the delivery has unbalanced quotes).
    """
    row_id = col("tick")
    line_text = col("line_text")
    delivery_window = Window.partitionBy("file_id")
    file_window = Window.partitionBy("file_id", "file_name").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_odd_line = col("last_line") - col("last_tick") + col("last_odd_tick")
    starts_in_quotes = F.sum("odd_lines").over(preceding_window) % 2 == 1
    splits_df = (
        lines_df.withColumn("tick", monotonically_increasing_id())
        .groupBy(*SPLIT_KEY)
        .agg(
            count("*").alias("lines"),
            F.max(row_id).alias("last_tick"),
            count_if(has_odd_quotes(line_text)).alias("odd_lines"),
            F.max(when(has_odd_quotes(line_text), row_id)).alias("last_odd_tick"),
            min_by(line_text, row_id).alias("first_text"),
            # Without a collection aggregate, Spark would sort all lines to aggregate a string.
            collect_set("split_start").alias("starts"),
        )
        .withColumn("split_start", get("starts", 0))
        .withColumn(
            "file_id", file_id_of(col("file_name")) if file_id is None else file_id
        )
        .withColumn(
            "last_line", F.sum("lines").over(delivery_window.orderBy(*SPLIT_KEY))
        )
    )
    metadata_df = splits_df.select(
        *(*SPLIT_KEY, "file_id", "lines", "last_tick", "last_line"),
        first("first_text").over(file_window).alias("header"),
        when(starts_in_quotes, F.max(last_odd_line).over(preceding_window)).alias(
            "open_line"
        ),
        (F.max("odd_lines").over(delivery_window) > 0).alias("has_breaks"),
    )
    with session_settings(lines_df.sparkSession, _SPLIT_AGGREGATION_SETTINGS):
        return materialize_with_metrics(metadata_df)


def number_lines(lines_df: DataFrame, splits: Stored) -> DataFrame:
    """Add ``line_no`` and the split metadata to each line without a shuffle (second pass).

    Spark only exposes the order within a split, so each split is offset by the preceding lines.
    If the splits change, the query fails instead of misnumbering; see ``scan_in_fixed_splits``.
    """
    indexed_df = lines_df.withColumn("tick", monotonically_increasing_id())
    remaining = col("last_tick") - col("tick")
    line_no = when(remaining.between(0, col("lines") - 1), col("last_line") - remaining)
    split_error = raise_error(
        concat(lit("the splits changed while reading "), "file_name")
    )
    return lookup_join(indexed_df, splits, SPLIT_KEY, "left").withColumn(
        "line_no", line_no.otherwise(split_error)
    )


def merge_multiline_records(numbered_lines: Stored) -> DataFrame:
    """Merge the lines spanned by a quoted value into one record, keeping the first line number.

    A multiline record starts and ends on a line with an odd number of quotes. Splits are divided
    into blocks, each annotated with its initial quote state, so no task has to hold a whole split.
    Larger inputs get more tasks rather than larger ones. The input is scanned twice and must
    include each split's ``SPLIT_END_KEY`` and ``open_line`` columns.
    """
    line_no = col("line_no")
    is_unbalanced = has_odd_quotes(col("line_text"))
    block_key = [*SPLIT_END_KEY, "block"]
    lines_df = numbered_lines.rows.withColumn(
        "block", floor_div(line_no, _LINES_PER_BLOCK)
    )
    quote_stats_df = lines_df.groupBy(*block_key, "open_line").agg(
        count_if(is_unbalanced).alias("odd_lines"),
        F.max(when(is_unbalanced, line_no)).alias("last_odd"),
    )
    split_window = Window.partitionBy(*SPLIT_END_KEY).orderBy("block")
    block_open_line = _open_value_start_line(
        split_window, col("odd_lines"), col("last_odd")
    ).alias("open_line")
    lines_df = lookup_join(
        lines_df.drop("open_line"),
        materialize_with_metrics(quote_stats_df.select(*block_key, block_open_line)),
        block_key,
    )

    block_window = Window.partitionBy(*block_key).orderBy(line_no)
    open_line = _open_value_start_line(
        block_window, is_unbalanced.cast("int"), when(is_unbalanced, line_no)
    )
    is_continuation = line_no - col("opened") < MAX_LINES_PER_RECORD
    record_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    record_text = array_join(record_lines, "\n").alias("line_text")
    with_record_start_df = (
        repartition_by_size(lines_df, numbered_lines.size, *block_key)
        .withColumn("opened", open_line)
        .withColumn("first", when(is_continuation, col("opened")).otherwise(line_no))
    )
    return (
        repartition_by_size(
            with_record_start_df, numbered_lines.size, "file_id", "first"
        )
        .groupBy("file_id", "first")
        .agg(F.min("last_line").alias("last_line"), record_text)
        .withColumnRenamed("first", "line_no")
    )


def split_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return settings that keep file splits balanced and stable as the executor count changes."""
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def scan_in_fixed_splits(
    spark: SparkSession, folder: str, named_by: str = "file_name"
) -> DataFrame:
    """Run ``scan_lines`` with split boundaries that stay the same on every pass.

    A scan splits files using the settings of the session that created it, so this uses an
    isolated session.
    """
    scan_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **split_settings(spark)}.items():
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    lines_df = scan_lines(scan_session.read, folder, named_by)
    # Union with an empty DataFrame to bind the result to the caller's session.
    return create_literal_df(spark, [], lines_df.schema).unionByName(lines_df)


def _open_value_start_line(
    window: WindowSpec, odd_line_count: Column, last_odd_line: Column
) -> Column:
    """Return the start line of the quoted value still open before each row, or null if none.

    The ``open_line`` column provides the quote state at the start of the window.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_toggled = coalesce(F.sum(odd_line_count).over(preceding_window), lit(0)) % 2 == 1
    start_line = coalesce(F.max(last_odd_line).over(preceding_window), "open_line")
    return when(is_toggled != isnotnull("open_line"), start_line)
