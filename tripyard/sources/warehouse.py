"""Access to the tables of a trip warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripyard.functions.rules import width_rules
from tripyard.schemas import (
    MALFORMED_LINES_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    STAGED_TRIPS_SCHEMA,
    TRIPS_SCHEMA,
    WEEKLY_COUNTS_SCHEMA,
)
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import new_scratch_path
from tripyard.sources.storage import Storage
from tripyard.sources.table import Table

COPY_TAG = "initial-copy"

log = logging.getLogger(__name__)


class Warehouse:
    """A directory of tables: loaded and staged trips and weekly counts, plus any that jobs add.

    ``path`` defaults to a new scratch directory that is deleted on application exit. The loaded and
    staging tables reject new rows that exceed the column widths, unless ``check_widths`` is False.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, check_widths: bool = True
    ):
        self.check_widths = check_widths
        self.spark = spark
        self.path = path or new_scratch_path(spark, "warehouse")

    def table(self, name: str, schema: StructType, monthly: bool = False) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(self.spark, f"{self.path}/{name}", schema, monthly)

    @property
    def trips(self) -> Table:
        """All loaded trips, partitioned by month."""
        return self._core("trips_ldw", TRIPS_SCHEMA, monthly=True)

    @property
    def weekly_counts(self) -> Table:
        """The per-chunk weekly counts of all loads."""
        return self._core("trips_by_area_ldw", WEEKLY_COUNTS_SCHEMA)

    @property
    def staged_trips(self) -> Table:
        """The trips of the current load, each with its source file."""
        return self._core("trips_stg", STAGED_TRIPS_SCHEMA)

    @property
    def staged_weekly_counts(self) -> Table:
        """The per-chunk weekly counts of the current load."""
        return self._core("trips_by_area_stg", WEEKLY_COUNTS_SCHEMA)

    @property
    def quarantine(self) -> Table:
        """Rejected input records, stored unchanged with the rejection reason in ``problem``."""
        return self.table("quarantine", REJECTED_RECORDS_SCHEMA)

    def reject(self, rejected_df: DataFrame, tag: str | None = None) -> int:
        """Append records to the quarantine table, then log and return their count."""
        count = self.quarantine.append(rejected_df, tag).count
        if count:
            log.warning("%d records were refused; see %s", count, self.quarantine.path)
        return count

    @property
    def malformed_lines(self) -> Table:
        """Input lines that could not be parsed as records, each with its ``load`` tag."""
        return self.table("malformed_lines", MALFORMED_LINES_SCHEMA)

    def set_aside(self, malformed_df: DataFrame, tag: str) -> DataFrame:
        """Persist a load's malformed lines and return them as stored."""
        stored = self.malformed_lines.append(
            malformed_df.withColumn("load", lit(tag)), tag
        )
        if stored.count:
            log.warning(
                "%d lines are malformed; see %s",
                stored.count,
                self.malformed_lines.path,
            )
        return stored.rows

    def copy_trips(self, data_dir: str) -> int:
        """Idempotently seed ``trips_ldw`` from ``data_dir`` and return the copy's maximum id."""
        return _load_initial_copy(self.trips, data_dir, "trips_ldw")

    def copy_weekly_counts(self, data_dir: str) -> int:
        """Like ``copy_trips``, for ``trips_by_area_ldw``."""
        return _load_initial_copy(self.weekly_counts, data_dir, "trips_by_area_ldw")

    def tables(self) -> dict[str, Table]:
        """Return all tables with at least one commit, keyed by name."""
        names = Storage(self.spark, self.path).names(self.path)
        tables_by_name = {
            name: Table.open(self.spark, f"{self.path}/{name}") for name in names
        }
        return {name: table for name, table in tables_by_name.items() if table}

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def _core(self, name: str, schema: StructType, monthly: bool = False) -> Table:
        rules = width_rules(schema.names) if self.check_widths else None
        return Table(self.spark, f"{self.path}/{name}", schema, monthly, rules)


def _load_initial_copy(table: Table, data_dir: str, name: str) -> int:
    table.append(read_input(table.spark, data_dir, name), COPY_TAG)
    return table.max_id(COPY_TAG)
