"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it against executor loss and measures its
actual size, which determines whether it can be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripyard.sources.storage import Storage, TemporaryFolder, generate_unique_name

# For output that is only read after the write returns, so nothing checks for a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_WORD_BYTES = 8

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Stored:
    """A DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns. The metrics remain valid as upper bounds."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Stored":
        """Filter rows. The metrics remain valid as upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application ends."""
    return f"{_scope.get() or _get_application_folder(spark)}/{label}-{generate_unique_name()}"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a directory with the lifetime of a ``new_scratch_path``, unless removed earlier."""
    parent = _scope.get() or _get_application_folder(spark)
    return Storage(spark, parent).temporary_folder(parent, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Loads and micro-batches run in a scope so long-running applications do not accumulate them.
    """
    parent = _get_application_folder(spark)
    folder = Storage(spark, parent).temporary_folder(parent, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage and read them back.

    To keep the result beyond a ``scratch_scope``, pass an unused ``path`` allocated before it.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, path: str | None = None) -> Stored:
    """Materialize ``rows``, collecting the row count and size during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, *size_metrics(rows.schema))
    return Stored(materialize(observed_df, path), **observation.get)


def measure(rows: DataFrame) -> Stored:
    """Compute the row count and size of already persisted data without rewriting it."""
    return Stored(rows, **rows.agg(*size_metrics(rows.schema)).first().asDict())


def size_metrics(columns: StructType) -> list[Column]:
    """Build the aggregate expressions for the ``count`` and ``size`` fields of ``Stored``."""
    size_terms = [f"{2 * _WORD_BYTES * (len(columns) + 1)}L"]
    for field in columns:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # Each value takes one word in memory and at least two characters in JSON.
            size_terms.append(
                f"coalesce(octet_length(to_json(`{field.name}`)), 0) * {_WORD_BYTES // 2}L"
            )
    return [
        expr("count(*) AS count"),
        expr(f"coalesce(sum({' + '.join(size_terms)}), 0) AS size"),
    ]


def _get_application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = (
            Storage(spark, root).temporary_folder(root, "tripyard").path
        )
    return _application_folders[key]
