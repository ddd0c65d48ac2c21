"""Streaming jobs that monitor the ingest attempt log to produce user alerts and track overdue files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_dt_interval, when

from tripyard.functions.attempts import is_final_failure, is_finished
from tripyard.functions.clock import seconds_between
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import prefilter_by_batch_keys, find_new_rows
from tripyard.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from tripyard.sources.scratch import materialize, measure, materialize_with_metrics
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming.job import StreamJob

RUN_LIMIT_MINUTES = 60


class StatusAlerts(StreamJob):
    """Maintains an outbox with one alert per attempt that ``finished`` its file or ``failed`` permanently.

    This job sends no notifications; a notifier of the user's choice reads the outbox.
    """

    name = "alert_outbox"
    columns = schema(
        attempt_id=LONG,
        kind=STRING,
        file_id=LONG,
        file_name=STRING,
        task_name=STRING,
        started_at=TIMESTAMP_NTZ,
        duration_s=DOUBLE,
        error_message=STRING,
    )

    def __init__(self, warehouse: Warehouse, files: DataFrame):
        super().__init__(warehouse)
        self._names = measure(files.select("file_id", "file_name"))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter to attempts that require an alert and add the alert's ``kind``."""
        kind = when(is_finished(), "finished").when(is_final_failure(), "failed")
        return stream.withColumn("kind", kind).where(isnotnull("kind"))

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Append alerts not yet in the outbox, deduplicating redelivered messages by ``attempt_id``."""
        alerts = materialize_with_metrics(batch.dropDuplicates(["attempt_id"]))
        existing_alerts = prefilter_by_batch_keys(
            self.table.read(), alerts.rows, ["attempt_id"], alerts.count
        )
        new_alerts = find_new_rows(alerts.rows, existing_alerts, ["attempt_id"])
        self.table.append(
            lookup_join(
                new_alerts, self._names, ["file_id"], "left", census=alerts.rows
            ),
            tag,
        )


def build_file_events(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Union file arrivals and completed loads into the event stream that ``OverdueFiles`` reads."""
    loads = attempts.where(is_finished()).select(
        "file_id", col("started_at").alias("loaded_at")
    )
    return files.select("file_id", "arrived_at").unionByName(
        loads, allowMissingColumns=True
    )


class OverdueFiles(StreamJob):
    """Tracks files that are not loaded yet, or were loaded more than ``limit_minutes`` after arrival.

    Aggregating a union of both event types keeps one state row per file, regardless of event
    order. A stream-stream join would keep every message in state indefinitely.
    """

    name = "overdue_files"
    columns = schema(
        file_id=LONG, arrived_at=TIMESTAMP_NTZ, loaded_at=TIMESTAMP_NTZ, delay_s=LONG
    )
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, limit_minutes: int = RUN_LIMIT_MINUTES):
        super().__init__(warehouse)
        self._limit_minutes = limit_minutes

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the times of each file's arrival and first completed load, null if not yet known."""
        min_timestamps = (
            F.min(name).alias(name) for name in ("arrived_at", "loaded_at")
        )
        return stream.groupBy("file_id").agg(*min_timestamps)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Recompute the overdue status of the files in the batch. This is idempotent."""
        updated_files = materialize(batch)
        arrived_at = col("arrived_at")
        loaded_at = col("loaded_at")
        deadline = arrived_at + make_dt_interval(mins=lit(self._limit_minutes))
        overdue = updated_files.where(
            arrived_at.isNotNull() & (loaded_at.isNull() | (loaded_at > deadline))
        )
        overdue_with_delay = overdue.withColumn(
            "delay_s", seconds_between(arrived_at, loaded_at)
        )
        unchanged_files = find_new_rows(self.table.read(), updated_files, ["file_id"])
        self.table.replace(
            unchanged_files.unionByName(overdue_with_delay).hint("rebalance")
        )
