"""Reports on the attempt log. Messages can be duplicated, so each report deduplicates them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tripyard.functions.attempts import is_final_failure, is_finished
from tripyard.operators.percentiles import summarize_with_percentiles
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize


def attempt_summary(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarize each file's status, retries, processing time and last error from the attempt log.

    A file is ``waiting`` if it has no attempts, ``finished`` once its last task has succeeded,
    ``failed`` if its latest attempt exhausted the retries, and ``running`` otherwise.
    """
    is_failed = col("outcome") == "failed"
    order_cols = ("started_at", "attempt_id")
    file_stats = (
        attempts.distinct()
        .groupBy("file_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed).alias("failures"),
            F.sum("duration_s").alias("busy_s"),
            bool_or(is_finished()).alias("finished"),
            F.max(
                struct(*order_cols, "task_name", is_final_failure().alias("spent"))
            ).alias("last"),
            F.max(when(is_failed, struct(*order_cols, "error_message"))).alias(
                "last_failure"
            ),
        )
    )
    status = (
        when(isnull("last"), "waiting")
        .when(col("finished"), "finished")
        .when(col("last.spent"), "failed")
        .otherwise("running")
    )
    metric_cols = ["attempts", "failures", "busy_s"]
    return (
        files.join(file_stats, "file_id", "left")
        .fillna(0, metric_cols)
        .select(
            "file_id",
            status.alias("status"),
            *metric_cols,
            col("last.task_name").alias("last_task"),
            col("last_failure.error_message").alias("last_error"),
        )
    )


def task_durations(attempts: DataFrame) -> DataFrame:
    """Compute duration statistics in seconds per task and outcome, ignoring null durations."""
    group_cols = ["task_name", "outcome"]
    durations = attempts.where(isnotnull("duration_s")).select(
        "attempt_id", *group_cols, "duration_s"
    )
    percentiles = {"median_s": 50, "p95_s": 95}
    aggregations = {"attempts": (F.sum, lit(1)), "total_s": (F.sum, col("duration_s"))}
    deduped_df = materialize(durations.distinct())
    return summarize_with_percentiles(
        deduped_df, group_cols, "duration_s", percentiles, aggregations
    )


def failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failures, affected files and final failures per task and ``cause``.

    The cause is the full error message, normalized to remove details that vary between attempts:
    indented stack trace lines are stripped, and each number is replaced with ``#``.
    """
    stripped_message = regexp_replace("error_message", r"\n[ \t][^\n]*", "")
    cause = regexp_replace(stripped_message, "[0-9]+", "#").alias("cause")
    is_final = is_final_failure().alias("is_final")
    return (
        attempts.where(col("outcome") == "failed")
        .select("attempt_id", "file_id", "task_name", "started_at", cause, is_final)
        .distinct()
        .groupBy("task_name", "cause")
        .agg(
            count("*").alias("failures"),
            count_distinct("file_id").alias("files"),
            count_if("is_final").alias("final_failures"),
            F.max("started_at").alias("last_seen"),
        )
    )


def run_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempt log for every source file."""
    files = read_input(spark, data_dir, "drop_files")
    return attempt_summary(files, read_input(spark, data_dir, "ingest_attempts"))


def run_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each ingestion task takes when it succeeds and when it fails."""
    return task_durations(read_input(spark, data_dir, "ingest_attempts"))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts by task and normalized error message."""
    return failure_causes(read_input(spark, data_dir, "ingest_attempts"))
