"""Helpers for running Python code on executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.session import session_settings
from tripyard.sources.scratch import materialize

T = TypeVar("T")

CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_BATCH = 64


def annotate(
    docs: DataFrame,
    annotate_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema_ddl: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``annotate_fn`` to the texts and add the ``schema_ddl`` columns, without a shuffle.

    The function receives whole UTF-8 texts in chunks of about ``piece_bytes``, with nulls passed as
    empty texts. Existing columns with an output name are replaced. Only ``text`` leaves the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(iter_arrow_values(texts), len, piece_bytes)
        batches = [
            pa.RecordBatch.from_pydict(annotate_fn(chunk), arrow_schema)
            for chunk in chunks
        ]
        release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark as nondeterministic so that filtering on an output column does not re-evaluate the UDF.
    annotate_udf = arrow_udf(annotate_batch, schema).asNondeterministic()
    temp_col = "_" * max(map(len, docs.columns)) + "result"
    annotated = docs.withColumn(
        temp_col, annotate_udf(coalesce("text", lit("")).cast("binary"))
    )
    return annotated.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def materialize_pass(annotated: DataFrame) -> DataFrame:
    """Materialize an annotation pass, limiting the size of the Arrow batches sent to Python."""
    with session_settings(annotated.sparkSession, {_BATCH_SETTING: 4 * CHUNK_BYTES}):
        return materialize(annotated)


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def arrow_to_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, ten times as fast as ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def iter_arrow_values(strings: pa.Array) -> Iterator:
    """Yield the values of an Arrow array, converting small batches with ``arrow_to_list``."""
    for start in range(0, len(strings), _VALUES_PER_BATCH):
        yield from arrow_to_list(strings.slice(start, _VALUES_PER_BATCH))


def release_memory() -> None:
    """Release unused memory, which allocators would otherwise retain while the worker is reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rows_to_columns(rows: Sequence[Mapping]) -> dict[str, list]:
    """Convert row mappings to a dict of column lists."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that builds an object once per Python worker and caches it across tasks.

    ``factory`` is broadcast with everything it references, so its closure must be of a fixed size.
    """
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create
