"""Tests for source report ordering and tie-breaking, and approximate aggregate accuracy."""

import math

import pytest

from tests.comparing import collect_sorted_rows, query_rows
from tripyard.plain_sql import load_sql
from tripyard.plans.reports import estimates

LATER = "2018-05-08 00:00:00"
LATEST = "2018-05-09 00:00:00"


def test_approx_distinct_trip_counts_are_within_tolerance(spark, data_dir, tmp_path):
    for _ in range(2):
        result_df = estimates.run_approx_distinct_trips(spark, data_dir, str(tmp_path))
    exact_counts = query_rows(
        data_dir, load_sql("tripyard.plans.reports", "exact_distinct_trips")
    )
    expected = {row[:2]: row[2] for row in exact_counts}
    assert {row[:2]: row[2] for row in collect_sorted_rows(result_df)} == pytest.approx(
        expected, rel=0.03, abs=1
    )


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    located_trips_sql = load_sql("tripyard.functions", "located_trips")
    sql = f"SELECT region, list(km ORDER BY km) FROM ({located_trips_sql}) WHERE km >= 0 GROUP BY region"
    distances = {
        region: kms for region, kms in query_rows(data_dir, sql) if region is not None
    }
    result = collect_sorted_rows(
        estimates.run_approx_distance_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in result] == [
        (r, p) for r in sorted(distances) for p in (50, 90, 99)
    ]
    for region, percentile, trip_count, km in result:
        assert trip_count == len(distances[region])
        min_rank = max(math.floor((percentile - 0.5) * trip_count / 100), 1)
        max_rank = min(math.ceil((percentile + 0.5) * trip_count / 100) + 1, trip_count)
        assert (
            distances[region][min_rank - 1] - 1e-6
            <= km
            <= distances[region][max_rank - 1] + 1e-6
        )
