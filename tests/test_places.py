"""Tests for bounding-box areas, grid cell scores and service zones."""

import random
from collections import Counter

import pytest

from tests.brute_force import find_connected_components, compute_stationary_distribution
from tests.comparing import collect_sorted_rows, query_rows
from tests.examples import trip
from tripyard.plain_sql import load_sql
from tripyard.plans.spatial.areas import weekly_average_in_area
from tripyard.plans.spatial.places import (
    run_cell_flow_rank,
    run_service_zones,
    service_zones,
)
from tripyard.schemas import TRIP_VALUES_SCHEMA


def query_cell_flows(data_dir: str, per_degree: int) -> list[tuple]:
    cell_exprs = (
        f"(floor({per_degree} * {endpoint}_lon), floor({per_degree} * {endpoint}_lat))"
        for endpoint in ("origin", "destination")
    )
    located_trips_sql = load_sql("tripyard.functions", "located_trips")
    return query_rows(
        data_dir,
        f"SELECT {', '.join(cell_exprs)}, count(*) FROM ({located_trips_sql}) WHERE km >= 0 GROUP BY ALL",
    )


@pytest.mark.parametrize(
    "bounds, region, expected",
    [
        ((1, 45, 2, 45), None, (2, 4, 2, 0.5)),
        ((1, 45, 2, 45), "Other", (1, 4, 1, 0.25)),
        ((179, 0, -179, 90), None, (2, 4, 1, 0.5)),
        ((1, 46, 2, 47), None, (0, 4, 0, 0.0)),
    ],
)
def test_area_average_includes_all_weeks(frame, bounds, region, expected):
    rows = [
        trip(1),
        trip(2, region="Other", time="2018-05-28 00:00:00"),
        trip(1, time=None),
    ]
    trips_df = frame([*rows, trip(180), trip(-179)], TRIP_VALUES_SCHEMA)
    assert collect_sorted_rows(weekly_average_in_area(trips_df, bounds, region)) == [
        expected
    ]


def test_cell_scores_match_stationary_distribution(spark, data_dir):
    flows = query_cell_flows(data_dir, 100)
    scores = {
        (x, y): score for x, y, score in run_cell_flow_rank(spark, data_dir).collect()
    }
    assert scores == pytest.approx(
        compute_stationary_distribution(flows) if flows else {}, rel=1e-9
    )


def test_zones_are_contiguous_and_meet_containment_threshold_unless_isolated(
    spark, data_dir
):
    rows = run_service_zones(spark, data_dir).collect()
    zone_by_cell = {(row.cell_x, row.cell_y): (row.zone_x, row.zone_y) for row in rows}
    flows = query_cell_flows(data_dir, 20)
    assert len(rows) == len(zone_by_cell) and set(zone_by_cell) == {
        cell for flow in flows for cell in flow[:2]
    }

    neighbours = [
        ((x, y), (x + i, y + j))
        for x, y in zone_by_cell
        for i in (-1, 0, 1)
        for j in (-1, 0, 1)
    ]
    assert (
        find_connected_components(
            [(a, b) for a, b in neighbours if zone_by_cell[a] == zone_by_cell.get(b)]
        )
        == zone_by_cell
    )
    non_isolated_zones = {
        zone_by_cell[a]
        for a, b in neighbours
        if zone_by_cell.get(b, zone_by_cell[a]) != zone_by_cell[a]
    }
    total_endpoints = Counter()
    internal_endpoints = Counter()
    for a, b, trip_count in flows:
        for cell in (a, b):
            total_endpoints[zone_by_cell[cell]] += trip_count
            internal_endpoints[zone_by_cell[cell]] += trip_count * (
                zone_by_cell[a] == zone_by_cell[b]
            )
    for row in rows:
        zone = row.zone_x, row.zone_y
        assert row.containment == pytest.approx(
            internal_endpoints[zone] / total_endpoints[zone]
        )
        assert row.containment >= 0.75 or zone not in non_isolated_zones


def test_adjacent_towns_with_few_cross_trips_are_not_merged(frame):
    rng = random.Random(0)

    def sample_point(town: int) -> tuple[str, str]:
        return (
            f"{town * 0.2 + rng.uniform(0.001, 0.199):.4f}",
            f"{rng.uniform(0.001, 0.099):.4f}",
        )

    routes = [(0, 0)] * 1500 + [(1, 1)] * 1500 + [(0, 1)] * 30
    trips_df = frame(
        [(None, None, None, *sample_point(a), *sample_point(b)) for a, b in routes],
        TRIP_VALUES_SCHEMA,
    )
    zones = collect_sorted_rows(service_zones(trips_df), "cell_x", "zone_x")
    assert set(zones) == {(x, x // 4 * 4) for x in range(8)}
