"""Match trips in dense blocks using tiles, without materializing candidate pairs as rows.

Each task receives a bounded tile of *left* trips and one of *right* trips. For each route endpoint,
it recursively bisects the left trips and accepts or prunes in bulk the right trips that are within
range of all or none of a group. Exact pairwise distances are computed only for right trips near a
small group's distance threshold, about n ** 1.5 of the n ** 2 pairs. The results are combined as
boolean matrices, and the task emits only a match count and a link per trip.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripyard.functions.clock import SECOND
from tripyard.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from tripyard.operators import kernels
from tripyard.operators.joins import lookup_join, get_shuffle_partitions
from tripyard.operators.locating import SIDES
from tripyard.sources.scratch import materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 8192

_AXES = {side: [f"{side}_{axis}" for axis in "xyz"] for side in SIDES}
_SMALL_GROUP = 16
_EPSILON_KM = 1e-9


def match_dense_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    block_keys: Sequence[str],
    seconds: int,
    max_km: float,
) -> DataFrame:
    """Match each left trip to nearby right trips in its block that are at most ``seconds`` later.

    Both inputs contain ``spot`` (the trip id, which breaks timestamp ties), ``micros`` and a route.
    Returns partial results per ``id``: the number of ``matches`` with a lower id, the lowest such
    id as ``match_id``, and the ``root`` of its connected component. Linking each trip to its root
    yields the same connected components as the full set of matches.
    """
    inputs = left_df.withColumn("is_host", lit(False)), right_df.withColumn(
        "is_host", lit(True)
    )
    combined_df = inputs[0].unionByName(inputs[1])
    is_right = col("is_host")
    tile_counts_df = combined_df.groupBy(*block_keys).agg(
        ceil(count_if(~is_right) / TILE).alias("rows"),
        ceil(count_if(is_right) / TILE).alias("columns"),
    )
    tiled_df = lookup_join(
        combined_df,
        materialize_with_metrics(tile_counts_df.where("rows > 0 AND columns > 0")),
        block_keys,
    )
    for side, axes in _AXES.items():
        point = to_cartesian_km(col(f"{side}_lon"), col(f"{side}_lat"))
        tiled_df = tiled_df.withColumns(dict(zip(axes, point)))
    for index_col, count_col, is_hashed in (
        ("row", "rows", ~is_right),
        ("column", "columns", is_right),
    ):
        hashed_tile = array(pmod(xxhash64("spot"), col(count_col)))
        all_tiles = sequence(lit(0), col(count_col) - 1)
        tiled_df = tiled_df.withColumn(
            index_col, explode(when(is_hashed, hashed_tile).otherwise(all_tiles))
        )

    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    tile_keys = [*block_keys, "row", "column"]
    tile_pairs = tiled_df.repartition(
        get_shuffle_partitions(tiled_df.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tile_pairs.applyInPandas(
        lambda trips: match_tiles(trips, seconds * SECOND, chord_km),
        "id long, match_id long, matches long, root long",
    )


def match_tiles(
    trips: pd.DataFrame, window_micros: int, chord_km: float
) -> pd.DataFrame:
    """Compute the ``match_dense_blocks`` output for one left tile and one right tile."""
    trips = trips.sort_values(
        ["micros", "spot", "is_host"], ascending=[True, True, False]
    )
    window_end = np.searchsorted(
        trips["micros"], trips["micros"] + window_micros, "right"
    )
    trips = trips.assign(
        turn=np.arange(len(trips), dtype=np.int32), reach=window_end.astype(np.int32)
    )
    left, right = (group.sort_values("spot") for _, group in trips.groupby("is_host"))

    def get_left_column(name: str) -> np.ndarray:
        return left[name].to_numpy()[:, None]

    right_positions = right["turn"].to_numpy()
    right_ids = right["spot"].to_numpy()
    is_match = (right_positions > get_left_column("turn")) & (
        right_positions < get_left_column("reach")
    )
    for axes in _AXES.values():
        is_match &= within_distance(
            left[axes].to_numpy(), right[axes].to_numpy(), chord_km
        )

    ids = np.append(left["spot"], right_ids)
    left_to_right = is_match & (right_ids < get_left_column("spot"))
    right_to_left = is_match ^ left_to_right
    min_match_ids = np.append(
        right_ids[left_to_right.argmax(axis=1)], ids[right_to_left.argmax(axis=0)]
    )
    counts = np.append(
        np.count_nonzero(left_to_right, axis=1), np.count_nonzero(right_to_left, axis=0)
    )
    result = {
        "id": ids,
        "match_id": min_match_ids,
        "matches": counts,
        "root": ids[_component_roots(is_match)],
    }
    return pd.DataFrame(result)[(counts > 0) | (ids != result["root"])]


def within_distance(left: np.ndarray, right: np.ndarray, reach: float) -> np.ndarray:
    """Return a mask of the left/right point pairs whose Euclidean distance is at most ``reach``."""
    in_range = np.empty((len(left), len(right)), bool)
    stack = [(np.arange(len(left)), np.arange(len(right)), np.zeros(len(right), bool))]
    while stack:
        left_indices, candidates, accepted = stack.pop()
        points = left[left_indices]
        centre = (
            points.min(axis=0, keepdims=True) + points.max(axis=0, keepdims=True)
        ) / 2
        radius = _distances(centre, points).max() + _EPSILON_KM
        signed_distance = _distances(centre, right[candidates])[0] - reach
        accepted = accepted.copy()
        accepted[candidates[signed_distance < -radius]] = True
        candidates = candidates[np.abs(signed_distance) <= radius]
        if len(left_indices) > _SMALL_GROUP and len(candidates):
            order = left_indices[np.argsort(points[:, np.ptp(points, axis=0).argmax()])]
            stack += [(half, candidates, accepted) for half in np.array_split(order, 2)]
        else:
            in_range[left_indices] = accepted
            in_range[np.ix_(left_indices, candidates)] = (
                _distances(points, right[candidates]) <= reach
            )
    return in_range


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, others.T)))


def _component_roots(is_match: np.ndarray) -> np.ndarray:
    """Return the lowest index in each trip's connected component, for left trips and then right.

    In each iteration, every trip links to one match that is still in a different component.
    """
    num_left = len(is_match)
    roots = np.arange(sum(is_match.shape))
    while (unmerged := is_match & (roots[:num_left, None] != roots[num_left:])).any():
        rows = np.flatnonzero(unmerged.any(axis=1))
        columns = np.flatnonzero(unmerged.any(axis=0))
        src = np.append(rows, unmerged.argmax(axis=0)[columns])
        dst = num_left + np.append(unmerged.argmax(axis=1)[rows], columns)
        roots = kernels.label_components(
            roots[np.column_stack([src, dst])], len(roots)
        )[roots]
    return roots
