"""Deduplicate and merge a batch against a much larger existing table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripyard.functions.clock import month_label
from tripyard.operators.bloom import filter_size_bytes, sift
from tripyard.operators.joins import broadcast_limit, null_safe_join
from tripyard.schemas import ARRIVAL_ORDER
from tripyard.sources.scratch import Stored
from tripyard.sources.table import Table


def find_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``.

    As in SQL, a key containing a null never matches unless ``null_safe`` is set. Existing keys are
    deduplicated before the shuffle; callers should do the same for a batch with hot keys.
    """
    existing_keys = existing.select(*key).distinct()
    if null_safe:
        return null_safe_join(batch, existing_keys, key, "left_anti")
    return batch.join(existing_keys, list(key), "left_anti").select(*batch.columns)


def prefilter_by_batch_keys(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_row_count: int | None = None,
) -> DataFrame:
    """Drop existing rows that cannot match a batch key, before any shuffle.

    Broadcasts a Bloom filter of the batch keys, sized by row count. If the filter would exceed the
    broadcast limit, all existing rows are returned, to be compared in a shuffle join.
    """
    batch_row_count = batch.count() if batch_row_count is None else batch_row_count
    if filter_size_bytes(batch_row_count) > broadcast_limit(batch.sparkSession):
        return existing
    return sift(existing, batch, key, batch_row_count)


def prefilter_by_month(
    existing: Table | DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``prefilter_by_batch_keys`` by month, pruning a monthly table to the batch's months.

    Most rows of a large batch fall in recent months, but a few late-arriving trips touch all the
    others. Months are prefiltered in ascending order of batch row count, as many as fit in one
    broadcast, and the rest are returned unfiltered. Months missing from a monthly table do not
    count toward the broadcast limit. The key must include ``datetime``. The batch is scanned twice,
    so it should be cheap to read.
    """
    month = month_label("datetime")

    def read_months(months: Collection[str]) -> DataFrame:
        if isinstance(existing, Table):
            return existing.read(months)
        return existing.where(month.isin(*months))

    limit = broadcast_limit(batch.sparkSession)
    counts = dict(batch.groupBy(month).count().collect())
    if isinstance(existing, Table):
        counts = {
            label: counts[label] for label in sorted(counts.keys() & existing.months())
        }
    sparse_months, sparse_row_count = set(), 0
    for label in sorted(counts, key=counts.get):
        if filter_size_bytes(sparse_row_count + counts[label]) <= limit:
            sparse_months.add(label)
            sparse_row_count += counts[label]
    dense_months = counts.keys() - sparse_months
    filtered = prefilter_by_batch_keys(
        read_months(sparse_months),
        batch.where(month.isin(*sparse_months)),
        key,
        sparse_row_count,
    )
    return filtered.unionByName(read_months(dense_months)) if dense_months else filtered


def append_new_records(table: Table, records: DataFrame) -> Stored:
    """Append the records whose source file and line are not already in the table.

    Records are loaded in file order, so Parquet statistics let the scan skip most of the table.
    """
    if table.exists():
        min_file_id, max_file_id = records.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        overlapping = table.read().where(
            col("file_id").between(min_file_id, max_file_id)
        )
        if not overlapping.isEmpty():
            records = find_new_rows(records, overlapping, ARRIVAL_ORDER)
    return table.append(records)


def upsert(table: Table, updates: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``updates`` into a summary table by ``key``, rewriting the whole table."""
    unchanged = null_safe_join(table.read(), updates, key, "left_anti")
    table.replace(unchanged.unionByName(updates).hint("rebalance"))
