"""Parquet tables with atomic commits.

Spark writes each load to a new directory, ``<path>/part=<name>``. A commit file in ``_commits``
then lists the table's directories, and readers use the latest commit. As a result, failed loads are
never visible, a table can be overwritten from its own data, and tagged loads are idempotent. Only
one writer at a time is supported. Superseded directories are not deleted.

The commit log is never listed: versions are consecutive, and each tag has its own marker file.
Small loads are compacted as they accumulate, so load cost does not grow with the table's history.
"""

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from tripyard.functions.clock import month_label
from tripyard.functions.rules import Rules, first_failed_rule
from tripyard.schemas import LONG, STRING, schema
from tripyard.sources.literals import create_literal_df
from tripyard.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, Stored, size_metrics
from tripyard.sources.storage import Storage, generate_unique_name

_TAG_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_LINEAGE_SCHEMA = schema(file_id=LONG)
# Once a table has this many loads below this size, they are compacted into one.
_SMALL_LOADS, _SMALL_BYTES = 32, 128 << 20


@dataclass(frozen=True)
class _Commit:
    """A snapshot of the table after a load, and what that load added. Version 0 means no table."""

    version: int = 0
    columns: str = ""
    monthly: bool = False
    folders: list[str] = field(default_factory=list)
    max_id: int = 0
    added: list[str] = field(default_factory=list)
    count: int = 0
    size: int = 0
    tag: str = ""
    small_parts: list[str] = field(default_factory=list)


class Table:
    """A table at ``path``. It is created by its first load and reads as empty until then.

    Columns are matched by name and must have the declared types. If there is an ``id`` column,
    rows without an id are assigned a unique one greater than all ids of earlier loads. A
    ``monthly`` table is partitioned by the month of ``datetime``, so months can be read and
    overwritten individually. The whole load is rejected if a row without an id violates ``rules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        monthly: bool = False,
        rules: Rules | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.monthly = monthly
        self._rules = rules
        self._storage = Storage(spark, path)
        self._commits = f"{path}/_commits"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table | None":
        """Open the table at ``path`` with its latest schema. Return None if it does not exist."""
        commit = cls(spark, path, StructType())._commit()
        if not commit.version:
            return None
        return cls(spark, path, StructType.fromDDL(commit.columns), commit.monthly)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit().version > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot; later loads do not affect the result.

        ``months`` selects partitions of a monthly table, given as yyyy-MM or ``unknown``.
        """
        folders = self._commit().folders
        return self._scan(
            [
                name
                for name in folders
                if months is None or _parse_partition_month(name) in months
            ]
        )

    def months(self) -> set[str]:
        """Return the non-empty partitions of a monthly table, in the format ``read`` accepts."""
        return set(map(_parse_partition_month, self._commit().folders))

    def max_id(self, tag: str | None = None) -> int:
        """Return the id high-water mark (at least 0), either current or as of a tagged load."""
        return (self._tagged(tag) if tag else self._commit()).max_id

    def loaded(self, tag: str) -> Stored | None:
        """Return the rows loaded under ``tag``, or None if no load has that tag."""
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag may hold letters, digits, '_', '.' and '-', not {tag!r}"
            )
        commit = self._tagged(tag)
        return self._added(commit) if commit.version else None

    def last_tag(self) -> str:
        """Return the tag of the latest load, or an empty string."""
        return self._commit().tag

    def with_origins(self, tag: str) -> DataFrame:
        """Read a load's rows with their source ``file_id``, even if the table schema omits it."""
        paths = [f"{self.path}/{name}" for name in self._tagged(tag).added]
        columns = (
            self.columns
            if "file_id" in self.columns.names
            else schema(self.columns, _LINEAGE_SCHEMA)
        )
        if not paths:
            return create_literal_df(self.spark, [], columns)
        return self.spark.read.schema(columns).parquet(*paths)

    def append(self, rows: DataFrame, tag: str | None = None) -> Stored:
        """Append rows unless ``tag`` is already committed, and return the load as stored."""
        return self.replace(rows, tag, months=())

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        months: Collection[str] | None = None,
    ) -> Stored:
        """Like ``append``, but overwrite the whole table or only the partitions in ``months``."""
        if tag and (existing_load := self.loaded(tag)):
            return existing_load
        base_commit = self._commit()
        if months is not None and len(base_commit.small_parts) >= _SMALL_LOADS:
            small_folders = [
                name
                for name in base_commit.folders
                if _parse_part_name(name) in base_commit.small_parts
            ]
            large_folders = [
                name for name in base_commit.folders if name not in small_folders
            ]
            base_commit = self._load(
                base_commit,
                self._scan(small_folders).hint("rebalance"),
                large_folders,
                None,
            )
        retained_folders = (
            []
            if months is None
            else [
                f
                for f in base_commit.folders
                if _parse_partition_month(f) not in months
            ]
        )
        return self._added(self._load(base_commit, rows, retained_folders, tag))

    def clear(self) -> None:
        """Truncate the table."""
        base_commit = self._commit()
        self._publish(base_commit, self._after(base_commit, max_id=base_commit.max_id))

    def gather(self) -> None:
        """Compact the table into fewer, larger files, preserving rows, ids and tags."""
        if len(self._parts()) > 1:
            self.replace(self.read().hint("rebalance"))

    def superseded(self) -> list[str]:
        """Return the load paths the table no longer references, for a retention job to delete.

        In-progress loads are included, so only call this while no job is writing to the table.
        """
        active_parts = self._parts()
        parts = [
            name for name in self._storage.names(self.path) if name.startswith("part=")
        ]
        return [f"{self.path}/{name}" for name in parts if name not in active_parts]

    def _parts(self) -> set[str]:
        return set(map(_parse_part_name, self._commit().folders))

    def _after(self, base_commit: _Commit, **fields) -> _Commit:
        return _Commit(
            base_commit.version + 1, self.columns.simpleString(), self.monthly, **fields
        )

    def _load(
        self,
        base_commit: _Commit,
        rows: DataFrame,
        retained_folders: list[str],
        tag: str | None,
    ) -> _Commit:
        added_folders, metrics = self._write(rows, base_commit.max_id)
        if violation := metrics.pop("broken"):
            raise ValueError(
                f"{self.path} refuses rows with {violation}; nothing was loaded"
            )
        small_parts = {*base_commit.small_parts} & {
            *map(_parse_part_name, retained_folders)
        }
        small_parts.update(
            map(
                _parse_part_name,
                added_folders if metrics["size"] < _SMALL_BYTES else [],
            )
        )
        fields = {
            "folders": retained_folders + added_folders,
            "added": added_folders,
            "small_parts": sorted(small_parts),
        }
        commit = self._after(base_commit, tag=tag or "", **fields, **metrics)
        self._publish(base_commit, commit)
        return commit

    def _write(self, rows: DataFrame, max_id: int) -> tuple[list[str], dict]:
        rows = self._conform(rows)
        if self.monthly:
            # Rebalancing splits skewed months across tasks and coalesces small ones.
            rows = rows.withColumn("month", month_label("datetime")).hint(
                "rebalance", "month"
            )
        new_max_id = lit(max_id)
        violation = lit(None).cast("string")
        if self._rules:
            rows = rows.withColumn("_is_new", isnull("id"))
            violation = F.min(when(col("_is_new"), first_failed_rule(self._rules)))
        if "id" in self.columns.names:
            # No shuffle follows, so a retried task renumbers only its own files. Each task reserves
            # 2**33 ids, which allows a billion tasks over the lifetime of a table.
            generated_id = monotonically_increasing_id() + (max_id + 1)
            rows = rows.withColumn("id", coalesce("id", generated_id))
            new_max_id = greatest(F.max("id"), new_max_id)
        observation = Observation()
        metrics = (
            new_max_id.alias("max_id"),
            violation.alias("broken"),
            *size_metrics(self.columns),
        )
        writer = (
            rows.observe(observation, *metrics)
            .drop("_is_new")
            .write.options(**NO_SUCCESS_MARKER_OPTIONS)
        )
        part = f"part={generate_unique_name()}"
        writer.parquet(
            f"{self.path}/{part}", partitionBy="month" if self.monthly else None
        )
        if self.monthly:
            names = self._storage.names(f"{self.path}/{part}")
            return [
                f"{part}/{name}" for name in names if name.startswith("month=")
            ], observation.get
        return [part] if observation.get["count"] else [], observation.get

    def _conform(self, rows: DataFrame) -> DataFrame:
        if "id" not in rows.columns:
            rows = rows.withColumn("id", lit(None).cast("long"))
        column_names = self.columns.names
        expected_schema = self.columns.simpleString()
        actual_schema = rows.select(*column_names).schema.simpleString()
        if actual_schema != expected_schema:
            raise TypeError(f"{self.path} takes {expected_schema}, not {actual_schema}")
        lineage_columns = [
            name
            for name in _LINEAGE_SCHEMA.names
            if name in rows.columns and name not in column_names
        ]
        return rows.select(*column_names, *lineage_columns)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.columns)
        partition_schema = (
            schema(part=STRING, month=STRING)
            if _parse_partition_month(folders[0])
            else schema(part=STRING)
        )
        reader = self.spark.read.schema(schema(self.columns, partition_schema)).option(
            "basePath", self.path
        )
        paths = [f"{self.path}/{name}" for name in folders]
        return reader.parquet(*paths).select(*self.columns.names)

    def _added(self, commit: _Commit) -> Stored:
        return Stored(self._scan(commit.added), commit.count, commit.size)

    def _commit(self) -> _Commit:
        """Find the latest commit by exponential search over version numbers."""
        version, step, is_doubling = 0, 1, True
        while step:
            found = self._storage.exists(self._commit_path(version + step))
            version += step * found
            is_doubling &= found
            step = step * 2 if is_doubling else step // 2
        return self._read_commit(version)

    def _tagged(self, tag: str) -> _Commit:
        latest_commit = self._commit()
        marker_path = f"{self._commits}/tags/{tag}.txt"
        if latest_commit.tag == tag:
            return latest_commit
        has_marker = self._storage.exists(marker_path)
        return self._read_commit(
            int(self._storage.read_text(marker_path)) if has_marker else 0
        )

    def _read_commit(self, version: int) -> _Commit:
        if not version:
            return _Commit()
        return _Commit(
            **json.loads(self._storage.read_text(self._commit_path(version)))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self._commits}/{version:010d}.json"

    def _publish(self, base_commit: _Commit, commit: _Commit) -> None:
        """Publish a commit, writing the previous tag's marker first so a crash cannot lose it."""
        marker_path = f"{self._commits}/tags/{base_commit.tag}.txt"
        if base_commit.tag and not self._storage.exists(marker_path):
            self._storage.publish_text(marker_path, str(base_commit.version))
        commit_json = json.dumps(asdict(commit))
        try:
            self._storage.publish_text(self._commit_path(commit.version), commit_json)
        except FileExistsError:
            raise RuntimeError(
                f"another writer changed {self.path}; nothing was loaded"
            ) from None


def _parse_part_name(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_month(folder: str) -> str:
    return folder.partition("/month=")[2]
