"""Scalable order-dependent operations: first row per key, row numbering and running totals.

None of these sorts a whole table or a whole group in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tripyard.operators.joins import null_safe_join
from tripyard.sources.scratch import materialize


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    ``count_as`` optionally names an extra column holding each key's input row count.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    counts = [F.count("*").alias(count_as)] if count_as else []
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *value_cols)).alias("_first"), *counts
    )
    columns = [name if name in keys else f"_first.{name}" for name in df.columns]
    return first_rows.select(*columns, *([count_as] if count_as else []))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in each task before the shuffle, so a hot group shuffles only ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 0-based global row number ordered by ``order_by``.

    Rows are range-partitioned, then sorted and numbered within each partition. The numbering is
    materialized because range boundaries are sampled and would change on recomputation. Only one
    summary row per partition is collected, to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_tick": monotonically_increasing_id()}
    numbered = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_tick"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, min_row_id, count in partition_stats:
        offsets[partition_id] = preceding_rows - min_row_id
        preceding_rows += count
    position = col("_tick") + get(lit(offsets), col("_range"))
    return numbered.select(*df.columns, position.alias("position"))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``weights``.

    Large groups are split across range partitions and summed in parallel. At most one group spans
    each partition boundary, so the broadcast offsets have at most one row per partition.
    """
    repartitioned = df.withColumns(dict(weights)).repartitionByRange(
        *group_cols, *order_by
    )
    materialized = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    segment_key = [*group_cols, "_range"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*segment_key)
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            *segment_key,
            *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in weights),
        )
        .dropna(how="all", subset=[f"_{name}" for name in weights])
    )
    running_window = (
        Window.partitionBy(*segment_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(name).over(running_window) + coalesce(f"_{name}", lit(0))).alias(name)
        for name in weights
    ]
    return null_safe_join(materialized, broadcast(offsets), segment_key, "left").select(
        *df.columns, *totals
    )
