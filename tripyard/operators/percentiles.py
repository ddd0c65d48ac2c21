"""Exact percentiles for groups of any size, in two scans and without sorting whole groups.

The first scan builds a histogram per group, with bins about 1% wide, to find each percentile's bin
and its rank within that bin. The second scan ranks only the values in those bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    nanvl,
    signum,
    when,
)

from tripyard.functions.keys import floor_div
from tripyard.operators.joins import null_safe_join, lookup_join
from tripyard.operators.ordering import with_running_totals
from tripyard.sources.scratch import materialize_with_metrics

# An aggregate that can merge its own partial results (F.sum, F.min or F.max) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]

_BINS_PER_LOG_UNIT = 100


def summarize_with_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the ``percentiles`` of ``value_col``.

    Percentile ``p``, from 1 to 100, is the value at ascending rank ``ceil(p * n / 100)`` (the
    nearest-rank method). ``value_col`` must not contain nulls.
    """
    binned = df.withColumn("_bin", _bin_index(col(value_col)))
    targets = materialize_with_metrics(
        _target_bins(binned, group_cols, list(percentiles.values()), aggregates)
    )
    target_ranks = targets.select(*group_cols, "_bin", "_percent", "_rank")
    value_counts = (
        lookup_join(
            binned.select(*group_cols, "_bin", value_col),
            target_ranks,
            [*group_cols, "_bin"],
        )
        .groupBy(*group_cols, "_percent", "_rank", value_col)
        .count()
    )
    weights = {"_reached": col("count")}
    ranked = with_running_totals(
        value_counts, [*group_cols, "_percent"], [value_col], weights
    )
    percentile_exprs = (
        F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    )
    percentile_values = (
        ranked.where(col("_reached") >= col("_rank"))
        .groupBy(*group_cols)
        .agg(*percentile_exprs)
    )
    return null_safe_join(
        targets.rows.select(*group_cols, *aggregates).distinct(),
        percentile_values,
        group_cols,
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. NaN is largest, as in a sort."""
    number = nanvl(value.cast("double"), lit(float("inf")))
    return floor(signum(number) * log1p(F.abs(number)) * _BINS_PER_LOG_UNIT)


def _target_bins(
    binned: DataFrame,
    group_cols: Sequence[str],
    percentiles: list[int],
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return the ``_bin``, in-bin ``_rank`` and group aggregates per group and ``_percent``."""
    partials = (
        agg_func(column).alias(name) for name, (agg_func, column) in aggregates.items()
    )
    histogram = binned.groupBy(*group_cols, "_bin").agg(
        count("*").alias("_size"), *partials
    )
    window = Window.partitionBy(*group_cols)
    bin_size = col("_size")
    cumulative = histogram.withColumns(
        {
            "_n": F.sum(bin_size).over(window),
            "_below": F.sum(bin_size).over(window.orderBy("_bin")) - bin_size,
            **{
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            },
        }
    )
    target_rank = floor_div(col("_n") * col("_percent") + 99, 100)
    return (
        cumulative.withColumn("_percent", explode(array_distinct(lit(percentiles))))
        .withColumn("_rank", target_rank - col("_below"))
        .where(col("_rank").between(1, bin_size))
    )
