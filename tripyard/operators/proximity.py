"""Find trips that are close in time, origin and destination without comparing all pairs.

Four steps reduce the number of candidate pairs without missing any match:

* Trips with identical time and route are deduplicated into a *spot*, keyed by their minimum id.
* Spots are indexed into *blocks* by time and the 3D coordinates of both endpoints. Each spot probes
  only the blocks within its tolerance, about 3.6 on average. A chord is never longer than its arc,
  so this also holds at the poles and the date line.
* In a dense block, the spots within half the tolerance of the median route form a *lane*. Any two
  of them match at both endpoints, so ``operators.lanes`` handles them without generating pairs.
* The remaining comparisons of individual trips in dense blocks are handled by ``operators.crowds``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tripyard.functions.clock import SECOND, epoch_micros
from tripyard.functions.geo import EARTH_RADIUS_KM, haversine_km, to_cartesian_km
from tripyard.functions.keys import all_of, floor_div
from tripyard.operators.crowds import match_dense_blocks
from tripyard.operators.joins import null_safe_join, lookup_join, salted_join
from tripyard.operators.locating import ROUTE_COLUMNS, SIDES, filter_valid_points
from tripyard.operators.ordering import keep_first
from tripyard.sources.scratch import (
    Stored,
    materialize,
    measure,
    materialize_with_metrics,
)

SPOT_KEY = ("micros", *ROUTE_COLUMNS)
# A block is dense if it has more spots than this.
DENSE_BLOCK_THRESHOLD = 200

# Block widths as multiples of the tolerance. Wider blocks produce more false candidates; narrower
# ones need more probes.
_SPACE_WIDTH = 10
_TIME_WIDTH = 5
_EPSILON_KM = 1e-6
# In a dense block, a spot with at most this many trips is cheaper to match per trip than by pairs.
_DUPLICATE_THRESHOLD = 32
_SPOT_COLUMNS = ("spot", "copies", "lane", *SPOT_KEY)
_LANE_ROUTE = tuple(f"lane_{name}" for name in ROUTE_COLUMNS)


@dataclass(frozen=True)
class Tolerance:
    """Maximum time difference and distance at each endpoint for two trips to be similar."""

    seconds: int = 60
    km: float = 0.1


@dataclass(frozen=True)
class SimilarTrips:
    """All matches found by ``find_similar_trips``.

    Any two similar trips share a lane or a spot, match in a dense block, or belong to paired spots.

    ``trips`` has the ``id`` and ``SPOT_KEY`` columns. ``copied`` holds each ``spot`` shared by
    multiple trips, with its ``lane`` if any. ``pairs`` lists each pair of similar spots once, as
    ``spot``, ``copies``, ``other_spot`` and ``other_copies``, except those covered by lane or
    dense-block matching. ``in_lanes`` has the ``id``, ``lane`` and ``micros`` of trips in lanes,
    and ``in_crowds`` is the output of ``match_dense_blocks``. Both are None if no block is dense.
    """

    trips: DataFrame
    copied: Stored
    pairs: DataFrame
    in_lanes: DataFrame | None = None
    in_crowds: DataFrame | None = None


def find_similar_trips(
    trips: DataFrame, tolerance: Tolerance, crowd: int = DENSE_BLOCK_THRESHOLD
) -> SimilarTrips:
    """Find similar trips among those with a timestamp and valid coordinates."""
    valid_trips = filter_valid_points(trips.where(isnotnull("datetime")))
    keyed_trips = materialize(
        valid_trips.select(
            "id", epoch_micros("datetime").alias("micros"), *ROUTE_COLUMNS
        )
    )
    deduplicated = keyed_trips.groupBy(*SPOT_KEY).agg(
        F.min("id").alias("spot"), count("*").alias("copies")
    )
    spots = materialize(deduplicated)
    block_counts = _with_block_key(spots, tolerance).groupBy("block").count()
    dense_blocks = materialize_with_metrics(
        block_counts.where(col("count") > crowd).select("block")
    )
    if not dense_blocks.count:
        probes = _build_probes(spots, tolerance)
        indexed = _with_other_prefix(_with_block_key(spots, tolerance))
        pairs = null_safe_join(probes, indexed, ["block"], also=_is_similar(tolerance))
        unassigned = spots.withColumn("lane", lit(None).cast("long"))
        return SimilarTrips(keyed_trips, _find_duplicated_spots(unassigned), pairs)

    lanes = materialize_with_metrics(_assign_lanes(spots, dense_blocks, tolerance))
    spots = lookup_join(spots, lanes.select("spot", "lane"), ["spot"], "left")
    spots = materialize(
        _expand_dense_blocks(spots, keyed_trips, dense_blocks, tolerance)
    )
    lane_trips = materialize(
        lookup_join(keyed_trips, lanes, SPOT_KEY).select("id", "lane", "micros")
    )
    pairs, dense_matches = _cross_lane_join_inputs(spots, tolerance)
    return SimilarTrips(
        keyed_trips,
        _find_duplicated_spots(spots.drop("in_crowd")),
        pairs,
        lane_trips,
        dense_matches,
    )


def _find_duplicated_spots(spots: DataFrame) -> Stored:
    return measure(spots.where(col("copies") > 1).drop("copies"))


def _assign_lanes(
    spots: DataFrame, dense_blocks: Stored, tolerance: Tolerance
) -> DataFrame:
    """Return the spots near a dense block's median route, each assigned to a single ``lane``."""
    medians = (percentile_approx(name, 0.5).alias(name) for name in ROUTE_COLUMNS)
    routes = (
        lookup_join(
            _with_block_key(spots, tolerance), dense_blocks, ["block"], "left_semi"
        )
        .groupBy(_block_key(tolerance).alias("lane"))
        .agg(*medians)
    )
    lane_blocks = _explode_nearby_blocks(routes, tolerance).withColumnsRenamed(
        dict(zip(ROUTE_COLUMNS, _LANE_ROUTE))
    )
    candidates = spots.select("spot", *SPOT_KEY, _block_key(tolerance).alias("block"))
    is_member = _is_near("lane", tolerance.km / 2 - _EPSILON_KM)
    members = lookup_join(
        candidates, materialize_with_metrics(lane_blocks), ["block"], also=is_member
    )
    return keep_first(members.drop("block", *_LANE_ROUTE), ["spot"], ["lane"])


def _expand_dense_blocks(
    spots: DataFrame, keyed_trips: DataFrame, dense_blocks: Stored, tolerance: Tolerance
) -> DataFrame:
    """Expand spots in dense blocks into one spot per trip, flagged ``in_crowd``.

    Spots with more than ``_DUPLICATE_THRESHOLD`` trips are neither expanded nor flagged.
    """
    dense_flags = dense_blocks.select("block", lit(True).alias("is_crowded"))
    use_dense_matching = isnotnull("is_crowded") & (
        col("copies") <= _DUPLICATE_THRESHOLD
    )
    flagged = lookup_join(
        _with_block_key(spots, tolerance), dense_flags, ["block"], "left"
    )
    flagged = flagged.select(*spots.columns, use_dense_matching.alias("in_crowd"))
    should_expand = col("in_crowd") & (col("copies") > 1)
    expanded = lookup_join(
        keyed_trips, materialize_with_metrics(flagged.where(should_expand)), SPOT_KEY
    )
    expanded = expanded.withColumns({"spot": col("id"), "copies": lit(1)}).drop("id")
    return flagged.where(~should_expand).unionByName(expanded)


def _cross_lane_join_inputs(
    spots: DataFrame, tolerance: Tolerance
) -> tuple[DataFrame, DataFrame]:
    """Return the similar spot pairs and the dense-block matches, excluding same-lane matches.

    Each probe is compared with a block's spots that have no lane, and with every lane but its own.
    """
    probes = _build_probes(spots.drop("in_crowd"), tolerance)
    indexed = _with_other_prefix(_with_block_key(spots, tolerance))
    join_keys = ["block", "other_lane"]
    lanes = materialize_with_metrics(indexed.select(*join_keys).dropna().distinct())
    is_other_lane = ~col("lane").eqNullSafe(col("other_lane"))
    lane_probes = lookup_join(
        probes, lanes, ["block"], also=is_other_lane, census=indexed
    )
    all_probes = probes.unionByName(lane_probes, allowMissingColumns=True)

    is_single = col("copies") == 1
    dense_spots = _with_block_key(spots.where("in_crowd"), tolerance).withColumnRenamed(
        "lane", "other_lane"
    )
    join_sides = (
        df.select(*join_keys, "spot", *SPOT_KEY)
        for df in (all_probes.where(is_single), dense_spots)
    )
    dense_matches = materialize(
        match_dense_blocks(*join_sides, join_keys, tolerance.seconds, tolerance.km)
    )
    target_flags = when(is_single, lit([False])).otherwise(lit([False, True]))
    all_probes = all_probes.withColumn("in_crowd", explode(target_flags))
    return (
        salted_join(
            all_probes, indexed, [*join_keys, "in_crowd"], also=_is_similar(tolerance)
        ),
        dense_matches,
    )


def _is_similar(tolerance: Tolerance) -> Column:
    """Match a similar pair only from its earlier spot, so probes need only look forward in time."""
    time_diff = col("other_micros") - col("micros")
    is_later = (time_diff > 0) | ((time_diff == 0) & (col("other_spot") > col("spot")))
    return (
        is_later
        & (time_diff <= tolerance.seconds * SECOND)
        & _is_near("other", tolerance.km)
    )


def _is_near(prefix: str, km: float) -> Column:
    endpoints = [(_point(side), _point(f"{prefix}_{side}")) for side in SIDES]
    # A latitude check rejects most non-matches at a fraction of the cost of a haversine distance.
    max_lat_diff = math.degrees((km + _EPSILON_KM) / EARTH_RADIUS_KM)
    is_lat_close = all_of(
        F.abs(point[1] - other[1]) <= max_lat_diff for point, other in endpoints
    )
    return is_lat_close & all_of(
        haversine_km(*point, *other) <= km for point, other in endpoints
    )


def _with_block_key(spots: DataFrame, tolerance: Tolerance) -> DataFrame:
    return spots.withColumn("block", _block_key(tolerance, [_time_bucket(tolerance)]))


def _build_probes(spots: DataFrame, tolerance: Tolerance) -> DataFrame:
    time_buckets = sequence(
        _time_bucket(tolerance), _time_bucket(tolerance, later_s=tolerance.seconds)
    )
    return _explode_nearby_blocks(spots, tolerance, [time_buckets])


def _with_other_prefix(spots: DataFrame) -> DataFrame:
    return spots.withColumnsRenamed({name: f"other_{name}" for name in _SPOT_COLUMNS})


def _block_key(tolerance: Tolerance, extra_buckets: Sequence[Column] = ()) -> Column:
    """Hash a route's six spatial bucket indices together with any ``extra_buckets``."""
    return xxhash64(*map(floor, _scaled_coordinates(tolerance)), *extra_buckets)


def _explode_nearby_blocks(
    routes: DataFrame, tolerance: Tolerance, extra_ranges: Sequence[Column] = ()
) -> DataFrame:
    """Explode each route into one row per ``block`` within the tolerance.

    ``extra_ranges`` holds an array of bucket indices for each additional dimension.
    """
    coords = {
        f"_place_{index}": coord
        for index, coord in enumerate(_scaled_coordinates(tolerance))
    }
    margin = 1 / _SPACE_WIDTH
    spatial_ranges = [
        sequence(floor(col(name) - margin), floor(col(name) + margin))
        for name in coords
    ]
    bucket_ranges = {
        f"_stripe_{index}": buckets
        for index, buckets in enumerate([*spatial_ranges, *extra_ranges])
    }
    exploded = routes.withColumns(coords)
    for name, buckets in bucket_ranges.items():
        exploded = exploded.withColumn(name, explode(buckets))
    return exploded.select(*routes.columns, xxhash64(*bucket_ranges).alias("block"))


def _scaled_coordinates(tolerance: Tolerance) -> list[Column]:
    """Scale a route's coordinates to block widths, offset so that (0, 0) is not on a boundary."""
    width = (tolerance.km + _EPSILON_KM) * _SPACE_WIDTH
    return [km / width + 0.5 for side in SIDES for km in to_cartesian_km(*_point(side))]


def _time_bucket(tolerance: Tolerance, later_s: int = 0) -> Column:
    width = max(tolerance.seconds, 1) * SECOND * _TIME_WIDTH
    return floor_div(col("micros") + later_s * SECOND, width)


def _point(side: str) -> tuple[Column, Column]:
    return col(f"{side}_lon"), col(f"{side}_lat")
