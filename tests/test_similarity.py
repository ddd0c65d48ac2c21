"""Tests for near-duplicate detection with thousands of slightly different records on one route."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import write_tables
from tests.brute_force import find_connected_components
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tripyard.functions.clock import SECOND
from tripyard.operators import crowds
from tripyard.operators.lanes import build_lane_edges, count_lane_matches
from tripyard.operators.proximity import Tolerance, find_similar_trips
from tripyard.plain_sql import load_sql
from tripyard.plans.spatial.similarity import (
    run_near_duplicate_trips,
    run_similar_trip_clusters,
)
from tripyard.schemas import TRIPS_SCHEMA


def reports(
    rng: random.Random,
    count: int,
    lon: float,
    jitter_degrees: float,
    jitter_seconds: int,
) -> list:
    """Generate near-duplicate records of one trip with bounded coordinate and time jitter."""

    def jitter_point(x: float, y: float) -> tuple[str, str]:
        x, y = (
            coord + rng.uniform(-jitter_degrees, jitter_degrees) for coord in (x, y)
        )
        return f"{(x + 180) % 360 - 180:.6f}", f"{y:.6f}"

    start = datetime(2020, 1, 1)
    times = (
        start + timedelta(seconds=rng.randint(0, jitter_seconds)) for _ in range(count)
    )
    return [
        (None, time, None, *jitter_point(lon, 45), *jitter_point(7.6, 45.1))
        for time in times
    ]


def shuffle_and_add_ids(rng: random.Random, rows: list) -> list:
    return [(row_id, *row) for row_id, row in enumerate(rng.sample(rows, len(rows)))]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    rows = reports(rng, 500, 7.5, 0.0002, 200) + reports(rng, 500, 7.5, 0.0012, 400)
    rows += reports(rng, 60, 7.5, 0.0002, 5_000) + reports(rng, 500, 180, 0.0004, 90)
    rows += rng.choices(rows, k=400) + rows[495:505] * 40
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {"trips_ldw": shuffle_and_add_ids(rng, rows)},
    )


@pytest.mark.parametrize("job", [run_near_duplicate_trips, run_similar_trip_clusters])
def test_dense_input_has_no_missing_or_duplicate_pairs(
    spark, crowded_dir, monkeypatch, job
):
    monkeypatch.setattr(crowds, "TILE", 150)
    sql = load_sql("tripyard.plans.spatial", job.__name__.removeprefix("run_"))
    assert_matches_sql(job(spark, crowded_dir), crowded_dir, sql)


def test_tight_cluster_of_near_duplicates_avoids_pair_explosion(frame):
    rng = random.Random(0)
    trips_df = frame(
        shuffle_and_add_ids(rng, reports(rng, 5_000, 7.5, 0.0001, 19)), TRIPS_SCHEMA
    )
    similar_trips = find_similar_trips(trips_df, Tolerance())
    assert (similar_trips.pairs.count(), similar_trips.in_lanes.count()) == (0, 5_000)


def test_wide_dense_cluster_avoids_pair_explosion(frame):
    rng = random.Random(0)
    trips_df = frame(
        shuffle_and_add_ids(rng, reports(rng, 4_000, 7.5, 0.0006, 59)), TRIPS_SCHEMA
    )
    similar_trips = find_similar_trips(trips_df, Tolerance(), crowd=0)
    assert (
        similar_trips.pairs.count() == 0
        and similar_trips.in_crowds.count() < 50 * 4_000
    )


def test_doubling_points_roughly_triples_distance_computations(monkeypatch):
    original_distances = crowds._distances
    distance_counts = []

    def distances_spy(points, other_points):
        distance_counts[-1] += len(points) * len(other_points)
        return original_distances(points, other_points)

    monkeypatch.setattr(crowds, "_distances", distances_spy)
    for count in (2_000, 4_000):
        distance_counts.append(0)
        points = np.random.default_rng(0).uniform(0, [0.12, 0.12, 0], (count, 3))
        expected = original_distances(points, points) <= 0.1
        assert np.array_equal(crowds.within_distance(points, points, 0.1), expected)
    assert (
        distance_counts[1] < 3.1 * distance_counts[0]
        and distance_counts[1] < 4_000**2 / 8
    )


@pytest.mark.parametrize(
    "seconds, slips", [(60, [0]), (60, [-1, 0, 1, 499_999]), (0, [0, 1])]
)
def test_lane_matches_and_components_equal_brute_force(
    frame, as_if_large, seconds, slips
):
    rng = random.Random(0)
    base_seconds = [*range(-70, 70), *range(1_000, 9_000, 30)]
    times = (rng.choice(base_seconds) * SECOND + rng.choice(slips) for _ in range(900))
    rows = shuffle_and_add_ids(rng, [(rng.randrange(2), micros) for micros in times])
    pairs = [
        (later[0], earlier[0])
        for earlier, later in combinations(rows, 2)
        if earlier[1] == later[1] and abs(earlier[2] - later[2]) <= seconds * SECOND
    ]
    trips_df = frame(rows, "id long, lane long, micros long")

    matches_df = (
        count_lane_matches(trips_df, seconds)
        .groupBy("id")
        .agg(F.min("match_id"), F.sum("matches"))
    )
    expected_df = (
        frame(pairs, "id long, other long")
        .groupBy("id")
        .agg(F.min("other"), F.count("*"))
    )
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(expected_df)
    self_loops = [(trip_id, trip_id) for trip_id, *_ in rows]
    assert find_connected_components(
        collect_sorted_rows(build_lane_edges(trips_df, seconds))
    ) == find_connected_components(pairs + self_loops)
