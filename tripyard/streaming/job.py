"""Base classes for streaming jobs: checkpointing, triggers and exactly-once micro-batch writes."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripyard.operators.joins import get_shuffle_partitions
from tripyard.operators.merging import upsert
from tripyard.session import session_settings
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.sources.storage import Storage
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

POLL_SECONDS = 30

_SMALL_STATE_PARTITIONS = 16


class StreamJob(ABC):
    """A streaming job that maintains the warehouse table ``name``.

    The checkpoint is stored in the warehouse, so a new instance resumes where the last one stopped.
    """

    name: str
    columns: StructType
    output_mode = "append"
    # Each state store partition writes a file per micro-batch, so jobs with small state use fewer partitions.
    has_small_state = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._checkpoint = f"{warehouse.path}/_checkpoints/{self.name}"

    @property
    def table(self) -> Table:
        """The job's target table."""
        return self.warehouse.table(self.name, self.columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. The output is passed to ``apply`` in micro-batches."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch. An interrupted batch is replayed on restart with the same ``tag``."""

    def start(self, stream: DataFrame, once: bool = False) -> StreamingQuery:
        """Start the query with a 30-second trigger, or an ``availableNow`` trigger if ``once`` is set."""
        trigger = (
            {"availableNow": True}
            if once
            else {"processingTime": f"{POLL_SECONDS} seconds"}
        )
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self._checkpoint).trigger(
            **trigger
        )
        spark = self.warehouse.spark
        small_state_conf = {
            "spark.sql.shuffle.partitions": min(
                get_shuffle_partitions(spark), _SMALL_STATE_PARTITIONS
            )
        }
        with session_settings(spark, small_state_conf if self.has_small_state else {}):
            return writer.foreachBatch(self._on_batch).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, and stop."""
        self.start(stream, once=True).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the tag also includes the checkpoint's query ID.
        storage = Storage(self.warehouse.spark, self._checkpoint)
        query_id = json.loads(storage.read_text(f"{self._checkpoint}/metadata"))["id"]
        with scratch_scope(self.warehouse.spark):
            self.apply(batch, f"{query_id}.{batch_id}")


class SummaryJob(StreamJob):
    """A streaming aggregation that upserts updated rows into the target table by ``key``."""

    key: tuple[str, ...]
    output_mode = "update"

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Upsert the batch. This is idempotent because rows hold full aggregates, not increments."""
        upsert(self.table, materialize(batch), self.key)
