"""Tests for the ML models: goodness of fit, holdout accuracy and injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.brute_force import compute_surprise_scores
from tests.comparing import sort_rows, collect_sorted_rows, query_rows
from tripyard.plain_sql import load_sql
from tripyard.plans.models import forecast, patterns, regions, unusual
from tripyard.schemas import TRIPS_SCHEMA
from tripyard.sources.inputs import read_input

LOCATED_TRIPS_SQL = load_sql("tripyard.functions", "located_trips")


def test_trip_pattern_clusters_are_compact_and_converged(spark, data_dir):
    sql = load_sql("tripyard.plans.models", "city_vectors")
    vectors = {row[:2]: row[2:] for row in query_rows(data_dir, sql)}
    result = collect_sorted_rows(patterns.run_learn_trip_patterns(spark, data_dir))
    assert [row[:2] for row in result] == sorted(vectors)
    rows_by_city = defaultdict(list)
    for area_id, trip_id, pattern in result:
        rows_by_city[area_id].append((pattern, *vectors[area_id, trip_id]))
    for rows in rows_by_city.values():
        assert len(set(rows)) == len({row[1:] for row in rows})
        labels, points = np.array(rows)[:, 0], np.array(rows)[:, 1:]
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in unique_labels]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            set(unique_labels) <= set(range(8))
            and np.mean(distances.argmin(axis=1) == assignments) >= 0.95
        )
        if len(set(rows)) >= 100:
            assert ((points - centroids[assignments]) ** 2).sum() <= 0.7 * len(
                rows
            ) * points.var(axis=0).sum()


def test_region_accuracy_is_comparable_to_one_degree_grid_baseline(spark, data_dir):
    sql = f"SELECT id, region, (floor(origin_lon), floor(origin_lat)) FROM ({LOCATED_TRIPS_SQL})"
    trips = query_rows(data_dir, f"{sql} WHERE origin_lon IS NOT NULL")
    result = {
        row.id: row
        for row in regions.run_infer_missing_region(spark, data_dir).collect()
    }
    assert sorted(result) == sorted(row[0] for row in trips)
    votes, test_rows = defaultdict(Counter), []
    for trip_id, region, cell in trips:
        split = "unlabelled" if region is None else "train" if trip_id % 5 else "test"
        assert (
            result[trip_id][1:3] == (split, region) and result[trip_id][3] is not None
        )
        if split == "train":
            votes[cell][region] += 1
        elif split == "test":
            test_rows.append((region, result[trip_id].predicted_region, cell))
    baseline = {
        cell: max(sorted(counts), key=counts.get) for cell, counts in votes.items()
    }
    model_errors = sum(region != predicted for region, predicted, _ in test_rows)
    baseline_errors = sum(region != baseline.get(cell) for region, _, cell in test_rows)
    assert model_errors <= baseline_errors + 0.01 * len(test_rows) + 3


def test_region_model_separates_adjacent_regions_and_ignores_test_labels(
    warehouse, frame
):
    def make_trip(trip_id: int, region: str | None, lon: str) -> tuple:
        return trip_id, region, None, None, lon, "45.5", None, None

    train = [make_trip(n, "West", "7.15") for n in (1, 2, 3, 4)]
    train += [make_trip(n, "East", "7.85") for n in (6, 7, 8)]
    held_out = [make_trip(5 * n, "Wrong", "7.85") for n in range(1, 9)]
    unlabelled = [
        make_trip(101, None, "7.86"),
        make_trip(102, None, "7.5"),
        make_trip(103, None, "-100"),
    ]
    result_df = regions.infer_missing_region(
        warehouse, frame(train + held_out + unlabelled, TRIPS_SCHEMA)
    )
    imputed = collect_sorted_rows(
        result_df.where("region IS NULL"), "id", "predicted_region"
    )
    assert imputed == [(101, "East"), (102, "West"), (103, "West")]
    assert collect_sorted_rows(warehouse.tables()["region_model_scores"].read()) == [
        (8, 0.0)
    ]


def test_forecast_error_is_near_or_below_baseline(spark, data_dir):
    result = collect_sorted_rows(forecast.run_forecast_weekly_trips(spark, data_dir))
    expected = query_rows(
        data_dir, load_sql("tripyard.plans.models", "forecast_baseline")
    )
    assert [row[:4] for row in result] == sort_rows(expected)
    assert all(0 <= row[4] < np.inf for row in result)
    baseline_error, model_error = (
        sum(abs(row[n] - row[2]) for row in result) for n in (3, 4)
    )
    assert model_error <= 1.2 * baseline_error + 20


@pytest.mark.parametrize("data", ["empty_dir", "awkward_large_dir"])
def test_scoring_handles_empty_input_and_disabled_broadcasts(spark, request, data):
    test_every_trip_gets_a_finite_score(spark, request.getfixturevalue(data))


def test_forecast_follows_trend_without_test_data_leakage(frame):
    def make_trips_df(weekly_counts: list[int]):
        start = datetime(2020, 1, 6)
        times = [
            start + timedelta(weeks=week)
            for week, n in enumerate(weekly_counts)
            for _ in range(n)
        ]
        return frame(
            [("Aster", time) for time in times], "region string, datetime timestamp_ntz"
        )

    rising_counts = [100 + 10 * week for week in range(40)]
    backtest_df = forecast.forecast_weekly_trips(make_trips_df(rising_counts))
    errors = forecast.forecast_errors(backtest_df).first()
    assert errors.model_error < errors.baseline_error / 2
    perturbed_df = forecast.forecast_weekly_trips(
        make_trips_df([*rising_counts[:-4], 0, 3000, 1, 1])
    )
    predictions = collect_sorted_rows(backtest_df, "week_start", "forecast")
    assert collect_sorted_rows(perturbed_df, "week_start", "forecast") == predictions
    future_df = forecast.forecast_coming_weeks(make_trips_df(rising_counts[:-4]))
    assert collect_sorted_rows(future_df, "week_start", "forecast") == predictions
    assert predictions[-1][0] == date(2020, 10, 5)


def test_forecast_ignores_incomplete_week_and_future_dated_trips(frame):
    def forecast_next_week(times: list[datetime], **options) -> list[tuple]:
        trips_df = frame(
            [("Aster", time) for time in times], "region string, datetime timestamp_ntz"
        )
        return collect_sorted_rows(
            forecast.forecast_coming_weeks(trips_df, 1, **options).drop("region")
        )

    hourly_times = [
        datetime(2020, 1, 6) + timedelta(hours=hour) for hour in range(168 * 12 + 60)
    ]
    expected = [(date(2020, 3, 30), 168.0)]
    assert forecast_next_week(hourly_times[: 168 * 12]) == expected
    assert (
        forecast_next_week(
            [*hourly_times, datetime(2020, 4, 5, 23), datetime(2021, 4, 1)]
        )
        == expected
    )
    assert forecast_next_week(hourly_times, as_of=date(2020, 3, 25)) == [
        (date(2020, 3, 23), 168.0)
    ]
    assert forecast_next_week([]) == []


def test_every_trip_gets_a_finite_score(spark, data_dir):
    scores = collect_sorted_rows(
        unusual.run_score_unusual_trips(spark, data_dir), "id", "score"
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(
        read_input(spark, data_dir, "trips_ldw"), "id"
    )
    assert np.isfinite([score for _, score in scores]).all()


def test_anomaly_scores_match_brute_force(spark, data_dir):
    features_sql = """
        (floor(10 * origin_lon), floor(10 * origin_lat)),
        (floor(10 * destination_lon), floor(10 * destination_lat)),
        floor(log2(km + 0.01)), (hour(datetime), isodow(datetime) > 5)"""
    trips = query_rows(
        data_dir,
        f"SELECT id, region, datasource, {features_sql} FROM ({LOCATED_TRIPS_SQL})",
    )
    scores, divergences = compute_surprise_scores(
        trips, unusual.PRIOR_TRIPS, unusual.UNSEEN_PSEUDOCOUNT
    )
    scored_df = unusual.run_score_unusual_trips(spark, data_dir)
    assert dict(collect_sorted_rows(scored_df, "id", "score")) == pytest.approx(
        scores, abs=1e-9
    )
    feeds = unusual.run_suspect_feeds(spark, data_dir).collect()
    assert {feed[:2]: feed.divergence for feed in feeds} == pytest.approx(
        divergences, abs=1e-9
    )


def test_injected_anomalies_score_highest(frame):
    rng = random.Random(0)

    def make_trip(source: str, hour: int | None = None, lon: float = 7.5) -> tuple:
        time = datetime(2020, 1, 6, rng.randint(7, 18) if hour is None else hour)
        coordinates = (
            f"{base + rng.uniform(0, 0.2):.4f}" for base in (7.5, 45, lon, 45)
        )
        return "Aster", time, source, *coordinates

    outliers = [make_trip("a", lon=100), make_trip("b", hour=3)]
    normal = [make_trip(source) for source in "abc" for _ in range(400)]
    stuck_clock = [make_trip("stuck", hour=0) for _ in range(100)]
    trips_df = frame(
        [(n, *row) for n, row in enumerate(outliers + normal + stuck_clock)],
        TRIPS_SCHEMA,
    )

    scores_df = unusual.score_unusual_trips(trips_df)
    assert scores_df.orderBy(desc("score")).first().id == 0
    time_outlier = scores_df.orderBy(desc("time_score")).first()
    assert (time_outlier.id, time_outlier.reason) == (1, "hour")
    worst_feed, *other_feeds = (
        unusual.suspect_feeds(trips_df).orderBy(desc("divergence")).collect()
    )
    assert (worst_feed.datasource, worst_feed.reason) == ("stuck", "hour")
    assert worst_feed.divergence > 5 and all(
        feed.divergence < 0.5 for feed in other_feeds
    )
