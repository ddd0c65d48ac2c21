"""Streaming ingestion of trip files from a drop folder."""

from abc import abstractmethod
from datetime import datetime, timezone
from time import perf_counter, sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripyard.functions.rules import load_rules
from tripyard.operators.cleaning import validate_and_clean, deduplicate_records
from tripyard.operators.csv_lines import malformed_lines, records_of
from tripyard.operators.joins import lookup_join
from tripyard.plans.ingest.drop_folder import load_files, report_failures
from tripyard.plans.warehouse.merge import first_sightings
from tripyard.schemas import DOUBLE, TIMESTAMP, LONG, STRING, TRIP_VALUES_SCHEMA, schema
from tripyard.session import session_settings
from tripyard.sources.deliveries import PLAIN, Layout
from tripyard.sources.inbox import Claim
from tripyard.sources.inputs import MAX_FILE_AGE
from tripyard.sources.lines import scan_lines, split_settings
from tripyard.sources.literals import create_literal_df
from tripyard.sources.scratch import materialize_with_metrics
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming.job import POLL_SECONDS, StreamJob

BATCH_LOG_SCHEMA = schema(
    batch=STRING,
    status=STRING,
    records=LONG,
    rejected=LONG,
    loaded=LONG,
    malformed_lines=LONG,
    failed_files=LONG,
    error=STRING,
    run_at=TIMESTAMP,
    duration_s=DOUBLE,
)

# The streaming file source re-lists every file in a micro-batch, by default with one task per file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileJob(StreamJob):
    """Base class for drop folder ingestion. Each set of claimed files is one micro-batch."""

    def __init__(self, warehouse: Warehouse, layout: Layout = PLAIN):
        super().__init__(warehouse)
        self._layout = layout
        self._claim: Claim | None = None

    def watch(self, drop_dir: str, once: bool = False) -> None:
        """Ingest files from ``<drop_dir>/consume``, polling every 30 seconds unless ``once`` is set.

        Spark's file source skips paths it has already read, and senders reuse file names. New files
        are therefore claimed into a separate folder first, then archived once the stream has
        processed them.
        """
        spark = self.warehouse.spark
        inbox = self._layout.inbox(spark, drop_dir)
        while True:
            for claim in inbox.claims():
                self._claim = claim
                reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
                listing_conf = {
                    _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism
                }
                with session_settings(spark, split_settings(spark) | listing_conf):
                    self.catch_up(scan_lines(reader, inbox.claimed_dir))
                inbox.archive(claim, self.failures(claim))
            if once:
                return
            sleep(POLL_SECONDS)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Load the batch under the claim's tag, which survives checkpoint loss, unlike ``tag``."""
        self.load(batch, self._claim)

    @abstractmethod
    def load(self, lines: DataFrame, claim: Claim) -> None:
        """Load the scanned lines of the claimed files. Implementations must be idempotent."""

    @abstractmethod
    def failures(self, claim: Claim) -> set[int]:
        """Return the IDs of the failed files in an already loaded claim."""


class LoadWarehouse(FileJob):
    """End-to-end recurring ingestion job that updates both warehouse tables via ``load_files``."""

    name = "warehouse_load"

    @property
    def table(self) -> Table:
        """The warehouse trips table."""
        return self.warehouse.trips

    def load(self, lines: DataFrame, claim: Claim) -> None:
        """Load each valid file's trips and weekly counts, and emit its alert."""
        load_files(
            self.warehouse, claim.tag, claim.files, lambda: self._layout.parse(lines)
        )

    def failures(self, claim: Claim) -> set[int]:
        """Return the IDs of files with a ``failed`` alert."""
        return report_failures(self.warehouse, claim.tag)


class QuarantiningJob(FileJob):
    """Quarantines invalid records instead of failing their file, and logs every batch.

    Only an invalid header or a malformed line fails a file, as none of its records can then be trusted.
    """

    @property
    def batch_log(self) -> Table:
        """Audit table with a ``success`` or ``files_failed`` row per batch and a ``failed`` row per exception."""
        return self.warehouse.table(f"{self.name}_batches", BATCH_LOG_SCHEMA)

    @abstractmethod
    def select(self, records: DataFrame) -> DataFrame:
        """Return the records to validate, with ``copies`` counting the input rows each represents."""

    @abstractmethod
    def new_rows(self, trips: DataFrame) -> DataFrame:
        """Return the rows to append, given a batch's valid trips."""

    def load(self, lines: DataFrame, claim: Claim) -> None:
        """Load the batch, unless the batch log shows that it has already completed."""
        if self.batch_log.loaded(claim.tag):
            return
        run_at = datetime.now(timezone.utc)
        start_time = perf_counter()

        def build_log_entry(**values) -> DataFrame:
            values.update(
                batch=claim.tag, run_at=run_at, duration_s=perf_counter() - start_time
            )
            row = [values.get(name) for name in BATCH_LOG_SCHEMA.names]
            return create_literal_df(self.warehouse.spark, [row], BATCH_LOG_SCHEMA)

        try:
            counts = self._write(self._layout.parse(lines), claim.tag)
        except Exception as error:
            self.batch_log.append(build_log_entry(status="failed", error=str(error)))
            raise
        status = "files_failed" if counts["failed_files"] else "success"
        self.batch_log.append(build_log_entry(status=status, **counts), claim.tag)

    def failures(self, claim: Claim) -> set[int]:
        """Return the IDs of files with at least one malformed line."""
        lines = self.warehouse.malformed_lines.loaded(claim.tag)
        if not (lines and lines.count):
            return set()
        return {
            row.file_id for row in lines.rows.select("file_id").distinct().collect()
        }

    def _write(self, parsed: DataFrame, tag: str) -> dict[str, int]:
        trips, rejected, validated = validate_and_clean(
            self.select(parsed), load_rules()
        )
        total_count, malformed_count = (
            validated.rows.agg(F.sum("copies"), count("flaw")).fillna(0).first()
        )
        counts = {
            "records": total_count - malformed_count,
            "malformed_lines": malformed_count,
            "failed_files": 0,
        }
        if malformed_count:
            lines = self.warehouse.set_aside(malformed_lines(rejected), tag)
            failed_files = materialize_with_metrics(lines.select("file_id").distinct())
            trips = lookup_join(trips, failed_files, ["file_id"], "left_anti")
            rejected = lookup_join(rejected, failed_files, ["file_id"], "left_anti")
            counts["failed_files"] = failed_files.count
        counts["rejected"] = self.warehouse.reject(rejected, tag)
        counts["loaded"] = self.table.append(
            self.new_rows(records_of(trips)), tag
        ).count
        return counts


class LandTrips(QuarantiningJob):
    """Cleans each file independently into a landing table. Duplicates across files are kept."""

    name = "landed_trips"
    columns = schema(schema(file_id=LONG, line_no=LONG), TRIP_VALUES_SCHEMA)

    def select(self, records: DataFrame) -> DataFrame:
        """Deduplicate within each file, keeping the first record of each trip."""
        return deduplicate_records(records, "file_id")

    def new_rows(self, trips: DataFrame) -> DataFrame:
        """Return all valid trips unchanged."""
        return trips


class MergeTrips(QuarantiningJob):
    """Insert-only merge: appends the first record of each trip not in the warehouse, regardless of age."""

    name = "merged_trips"

    @property
    def table(self) -> Table:
        """The warehouse trips table."""
        return self.warehouse.trips

    def select(self, records: DataFrame) -> DataFrame:
        """Return all records without deduplicating, with ``copies`` set to 1."""
        return records.withColumn("copies", lit(1))

    def new_rows(self, trips: DataFrame) -> DataFrame:
        """Return the first record for each new key, using null-safe key comparison."""
        return first_sightings(self.table, trips)
