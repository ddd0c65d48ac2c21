"""Grouped k-means that fits separate centroids for many groups at once."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from tripyard.operators import kernels
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import Stored, materialize_with_metrics

# Maximum number of grid cells that a group's rows are aggregated into to initialize centroids.
_CELLS = 4096


def fit_kmeans_by_group(
    points: DataFrame,
    group_col: str,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.03,
    max_passes: int = 50,
) -> Stored:
    """Return one row per value of the integer column ``group_col``, with up to ``k`` ``centres``.

    Each pass of Lloyd's algorithm is one scan and one aggregation across all groups, so a large
    group is distributed over all tasks. The result is the first set of centroids computed as means
    over all rows for which the next pass reassigns at most a ``tolerance`` fraction of any group's
    rows. Raises ``RuntimeError`` if the fit does not converge within ``max_passes``. ``points`` is
    scanned once per pass and should be materialized.
    """
    seeds = materialize_with_metrics(
        _init_centroids(points, group_col, features, k, seed)
    )
    centroids = seeds.select(group_col, "centres", col("centres").alias("previous"))
    for iteration in range(max_passes):
        # Check convergence from the third pass on, once the previous centroids are cluster means.
        check_convergence = iteration >= 2
        centroid_cols = {"cluster": "centres"} | (
            {"former": "previous"} if check_convergence else {}
        )
        assigned = with_nearest_centroid(
            points, centroids, group_col, features, k, centroid_cols
        )
        is_reassigned = (
            col("cluster") != col("former") if check_convergence else lit(True)
        )
        current = centroids.rows.select(group_col, col("centres").alias("previous"))
        updated = materialize_with_metrics(
            _cluster_means(assigned, group_col, features, is_reassigned).join(
                current, group_col
            )
        )
        if check_convergence and updated.rows.where(col("moved") > tolerance).isEmpty():
            return centroids.select(group_col, col("previous").alias("centres"))
        centroids = updated
    raise RuntimeError(f"k-means did not settle in {max_passes} passes")


def with_nearest_centroid(
    points: DataFrame,
    centroids: Stored,
    group_col: str,
    features: Sequence[str],
    k: int,
    centroid_cols: Mapping[str, str],
) -> DataFrame:
    """Add the index of each point's nearest centroid, out of up to ``k`` for its group.

    ``centroid_cols`` maps each output column to the column of ``centroids`` to search. Centroids
    are flattened into scalar columns before the join, so the per-row work is only arithmetic.
    """
    coordinate_exprs, distance_exprs = [], []
    for name, centroid_col in centroid_cols.items():
        squared_distances = []
        for index in range(k):
            axis_cols = [f"_{name}_{index}_{axis}" for axis in range(len(features))]
            coordinate_exprs += [
                f"coalesce(get(`{centroid_col}`, {index})[{axis}], double('inf')) AS {alias}"
                for axis, alias in enumerate(axis_cols)
            ]
            diffs = (
                f"(`{feature}` - {alias})"
                for feature, alias in zip(features, axis_cols)
            )
            squared_distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
        distance_exprs.append(f"array({', '.join(squared_distances)}) AS {name}")
    flattened = Stored(
        centroids.rows.selectExpr(group_col, *coordinate_exprs),
        centroids.count,
        centroids.size * k,
    )
    # Features are never null. fillna marks them non-nullable, so codegen omits the null checks.
    joined = lookup_join(
        points.fillna(0.0, list(features)), flattened, [group_col], census=points
    )
    index_exprs = (
        f"int(array_position({name}, array_min({name})) - 1) AS {name}"
        for name in centroid_cols
    )
    return joined.selectExpr(*points.columns, *distance_exprs).selectExpr(
        *points.columns, *index_exprs
    )


def _init_centroids(
    points: DataFrame, group_col: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    def fit_group(cells):
        cells = cells.sort_values("_cell")
        vectors = cells[list(features)].to_numpy()
        weights = cells["_rows"].to_numpy(float)
        centroids = kernels.fit_centroids(vectors, weights, k, seed).tolist()
        return pd.DataFrame(
            {group_col: cells[group_col].iloc[:1].to_numpy(), "centres": [centroids]}
        )

    by_group = _grid_summary(points, group_col, features).groupBy(group_col)
    return by_group.applyInPandas(
        fit_group, f"`{group_col}` long, centres array<array<double>>"
    )


def _grid_summary(
    points: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Aggregate all rows into per-cell feature means and row counts.

    The grid spans two standard deviations on either side of each group's mean.
    """
    num_bins = max(2, int(_CELLS ** (1 / len(features)) + 1e-9))
    moments = points.groupBy(group_col).agg(
        *(avg(name).alias(f"_mean_{name}") for name in features),
        *(stddev_pop(name).alias(f"_spread_{name}") for name in features),
    )
    cell_id = lit(0)
    for name in features:
        z_score = try_divide(col(name) - col(f"_mean_{name}"), col(f"_spread_{name}"))
        bin_index = least(
            greatest(floor((z_score + 2) / 4 * num_bins), lit(0)), lit(num_bins - 1)
        )
        cell_id = (cell_id * num_bins + bin_index) % (_CELLS + 1)
    cells = lookup_join(points, materialize_with_metrics(moments), [group_col]).groupBy(
        group_col, cell_id.alias("_cell")
    )
    return cells.agg(
        count("*").alias("_rows"), *(avg(name).alias(name) for name in features)
    )


def _cluster_means(
    assigned: DataFrame, group_col: str, features: Sequence[str], is_reassigned: Column
) -> DataFrame:
    clusters = assigned.groupBy(group_col, "cluster").agg(
        array(*map(avg, features)).alias("mean"),
        count("*").alias("rows"),
        count_if(is_reassigned).alias("moved"),
    )
    return clusters.groupBy(group_col).agg(
        sort_array(collect_list(struct("cluster", "mean")))["mean"].alias("centres"),
        (F.sum("moved") / F.sum("rows")).alias("moved"),
    )
