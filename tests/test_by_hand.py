"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.awkward import write_tables
from tests.comparing import collect_sorted_rows
from tests.examples import record
from tripyard.plans.ingest.attempts import run_failure_causes
from tripyard.plans.quality import repeats, timeliness
from tripyard.plans.reports import demand
from tripyard.plans.spatial import areas, routes

BASE_TIME = datetime(2018, 5, 7, 23, 30)


def ride(
    minutes: int | None = 0, source="vans", start=("7", "45"), end=("8", "46")
) -> tuple:
    return (
        "Aster",
        None if minutes is None else minutes_after_base(minutes),
        source,
        *start,
        *end,
    )


def minutes_after_base(minutes: int) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on trips, files (lists of trip numbers) and extra tables."""

    def run_job(job, trips=(), files=(), **tables) -> list[tuple]:
        tables["trips_ldw"] = [(trip_id, *row) for trip_id, row in enumerate(trips)]
        tables["raw_trips"] = [
            (file_id, file_id * line_no, *record(trip_number))
            for file_id, trip_numbers in enumerate(files, 1)
            for line_no, trip_number in enumerate(trip_numbers, 1)
        ]
        return collect_sorted_rows(job(spark, write_tables(tmp_path, tables)))

    return run_job


def test_busiest_hour_spans_midnight_and_excludes_window_end(report):
    trips = [
        ride(-60),
        ride(0),
        ride(20, None),
        ride(59, "bikes"),
        ride(60),
        ride(None),
    ]
    assert report(demand.run_busiest_hour, trips) == [("Aster", BASE_TIME, 3, 2)]


def test_null_datasource_is_distinct_from_subtotal(report):
    trips = [ride(0), ride(5, None), ride(9, start=(None, "4"))]
    totals = report(demand.run_dashboard_totals, trips)
    by_source = [(row[1], row[4], *row[6:]) for row in totals if row[0] and row[2]]
    assert len(totals) == 12 and by_source == [
        (False, None, 1, 1, minutes_after_base(5)),
        (False, "vans", 2, 1, minutes_after_base(9)),
        (True, None, 3, 1, minutes_after_base(9)),
    ]


def test_volume_outliers_deviate_from_weekday_median(report):
    monday_counts = [4, 4, 4, 4, 6, 6, 6, 50, 0, 7, 10]
    trips = [
        ride(week * 7 * 1440)
        for week, count in enumerate(monday_counts)
        for _ in range(count)
    ]
    assert report(timeliness.run_daily_volume_outliers, trips) == [
        ("Aster", date(2018, 7, 2), 0, 5.0, "low"),
        ("Aster", date(2018, 7, 16), 10, 6.0, "high"),
    ]


def test_reports_closed_and_ongoing_source_gaps_longer_than_one_day(report):
    trips = [ride(0), ride(1440), ride(2881), ride(0, "bikes"), ride(3000, None)]
    assert report(timeliness.run_source_silences, trips) == [
        ("bikes", BASE_TIME, None, 180_000),
        ("vans", minutes_after_base(1440), minutes_after_base(2881), 86_460),
    ]


def test_resent_files_require_same_records_in_same_order(report):
    files = [[1, 2], [2, 1], [1, 2, 2], [1, 2], [1, 2]]
    assert report(repeats.run_resent_files, files=files) == [(4, 1, 2), (5, 1, 2)]


def test_overlap_is_attributed_to_first_file_containing_trip(report):
    assert report(repeats.run_file_overlap, files=[[1, 1], [1, 2], [1, 2, 3, 4]]) == [
        (1, 1, 1, 1.0),
        *[(2, 1, 1, 0.5), (2, 2, 1, 0.5)],
        *[(3, 1, 1, 0.25), (3, 2, 1, 0.25), (3, 3, 2, 0.5)],
    ]


def test_area_flows_include_boundary_points_and_return_trips(report):
    boxes = [(1, "a", "district", None, 7.0, 45.0, 7.5, 45.5)]
    boxes += [(2, "b", "district", None, 7.6, 45.6, 8.0, 46.0)]
    trips = [ride()] * 3 + [
        ride(end=("7", "45")),
        ride(start=("8", "46"), end=("7.5", "45")),
    ]
    flows = report(areas.run_area_flows, trips, area_boxes=boxes)
    assert flows == [(1, 1, 1, 1, 0.25), (1, 2, 3, 1, 0.75), (2, 1, 1, 3, 1.0)]


def test_top_routes_exclude_same_cell_trips_and_use_earliest_peak_hour(report):
    trips = [ride(0), ride(60), ride(None, end=("-0.001", "46"))] + [
        ride(end=("7.001", "45"))
    ] * 3
    assert report(routes.run_top_routes, trips) == [
        ("Aster", 1, 700, 4500, 800, 4600, 2, 0),
        ("Aster", 2, 700, 4500, -1, 4600, 1, None),
    ]


def test_flags_swapped_axes_only_when_swap_moves_point_into_city(report):
    city_box = (1, "Aster", "city", "Aster", 7.0, 45.0, 8.0, 46.0)
    trips = [ride(), ride(end=("45.5", "7.5")), ride(end=("60", "60"))]
    swapped = report(areas.run_swapped_axes, trips, area_boxes=[city_box])
    assert swapped == [(1, "destination", "Aster", "vans", 7.5, 45.5)]


def test_failure_grouping_ignores_numbers_and_stack_traces(report):
    last_attempt = (
        2,
        1,
        "stage",
        3,
        minutes_after_base(5),
        1.0,
        "failed",
        "row 88 is bad",
    )
    attempts = [
        (1, 1, "stage", 1, BASE_TIME, 1.0, "failed", "row 7 is bad\n  at line 3"),
        last_attempt,
        last_attempt,
    ]
    causes = report(run_failure_causes, ingest_attempts=attempts)
    assert causes == [("stage", "row # is bad", 2, 1, 1, minutes_after_base(5))]
