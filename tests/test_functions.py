"""Tests for timestamp functions, coordinate functions and load rules against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.examples import record
from tripyard.functions import clock, geo
from tripyard.functions.keys import floor_div, isin_integers, key_hash
from tripyard.functions.points import split_point
from tripyard.functions.rules import load_rules
from tripyard.operators.cleaning import parse_trips, with_problem
from tripyard.operators.counting import count_by_week
from tripyard.schemas import RECORD_TEXT_SCHEMA


def evaluate_expressions(frame, inputs, schema, *expressions) -> list[tuple]:
    return [tuple(row) for row in frame(inputs, schema).select(*expressions).collect()]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(frame):
    cases = {
        "2018-03-25 02:30:00": datetime(2018, 3, 25, 2, 30),
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2021-02-29 00:00:00": None,
        "0000-01-01 00:00:00": None,
        "2020-01-01 00:00:00.5": None,
        " 2020-01-01 00:00:00": None,
        "2020-01-01": None,
        "soon": None,
    }
    inputs = [(text,) for text in cases]
    assert (
        dict(
            evaluate_expressions(frame, inputs, "t string", "t", clock.parse_time("t"))
        )
        == cases
    )


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(frame):
    start = datetime(2018, 3, 25, 1, 30)
    end = datetime(2018, 3, 25, 2, 30, 0, 999_999)
    assert evaluate_expressions(
        frame,
        [(start, end)],
        "a timestamp_ntz, b timestamp_ntz",
        clock.format_time("b"),
        clock.seconds_between(col("a"), col("b")),
        clock.seconds_between(col("b"), col("a")),
        clock.epoch_micros("b"),
    ) == [("2018-03-25 02:30:00", 3600, -3601, 1_521_945_000_999_999)]


def test_weeks_follow_iso_calendar(frame):
    timestamps = [
        (datetime(2018, 12, 31),),
        (datetime(2021, 1, 3, 23, 59, 59),),
        (None,),
    ]
    extractors = clock.iso_year, clock.iso_week, clock.week_start, clock.month_label
    assert evaluate_expressions(
        frame, timestamps, "t timestamp_ntz", *(extract("t") for extract in extractors)
    ) == [
        (2019, 1, date(2018, 12, 31), "2018-12"),
        (2020, 53, date(2020, 12, 28), "2021-01"),
        (None, None, None, "unknown"),
    ]


def test_count_by_week_groups_by_year_only_when_requested(frame):
    rows = [
        ("Aster", datetime(2018, 5, 7)),
        ("Aster", datetime(2019, 5, 6)),
        ("Aster", None),
    ]
    trips_df = frame(rows, "region string, datetime timestamp_ntz")
    assert collect_sorted_rows(count_by_week(trips_df)) == [("Aster", 19, 2)]
    by_year_df = count_by_week(trips_df, with_year=True)
    assert collect_sorted_rows(by_year_df) == [
        ("Aster", 2018, 19, 1),
        ("Aster", 2019, 19, 1),
    ]


def test_points_split_at_first_space_without_validation(frame):
    cases = [
        ("POINT (1 2 3)", "1", "2 3"),
        ("POINT(1 2)", "POINT(1", "2"),
        ("POINT (1)", "1", None),
        ("POINT ()", "", None),
        ("POINT (POINT (1) 2))", "1", "2"),
        (None, None, None),
    ]
    inputs = [case[:1] for case in cases]
    assert (
        evaluate_expressions(frame, inputs, "p string", "p", *split_point(col("p")))
        == cases
    )


@pytest.mark.parametrize(
    "fix_axes, expected", [(False, ("3", "45")), (True, ("45", "3"))]
)
def test_lat_is_first_coordinate_unless_fix_axes_is_set(frame, fix_axes, expected):
    trips_df = parse_trips(frame([record(3)], RECORD_TEXT_SCHEMA), fix_axes)
    assert collect_sorted_rows(trips_df, "lat_origin", "long_origin") == [expected]


def test_length_limits_count_code_points(frame):
    records_df = frame(
        [record(1, region="𝔘" * 10), record(1, region="x" * 11)], RECORD_TEXT_SCHEMA
    )
    assert collect_sorted_rows(with_problem(records_df, load_rules()), "problem") == [
        (None,),
        ("long_region",),
    ]


def test_haversine_handles_antimeridian_and_antipodes(frame):
    points = [
        (179.5, 0.0, -179.5, 0.0),
        (10.0, 20.0, -170.0, -20.0),
        (3.0, 4.0, 3.0, 4.0),
    ]
    distance_km = geo.haversine_km(*map(col, "abcd"))
    distances = evaluate_expressions(
        frame, points, "a double, b double, c double, d double", distance_km
    )
    assert [distance for (distance,) in distances] == pytest.approx(
        [111.19493, 20015.0868, 0.0]
    )


def test_cell_ids_preserve_order_and_round_trip(frame):
    cells = [(-36_000, 18_000), (-1, -1), (-1, 0), (0, -18_000), (36_000, 5)]
    ids_df = frame(cells, "x int, y int").select(
        geo.cell_id(col("x"), col("y")).alias("id")
    )
    decoded_df = ids_df.orderBy("id").select(*geo.decode_cell_id("id", "cell"))
    assert [tuple(row) for row in decoded_df.collect()] == cells


def test_key_helpers(frame):
    swapped_df = frame([("a", None), (None, "a")], "x string, y string")
    assert swapped_df.select(key_hash(["x", "y"])).distinct().count() == 2
    min_long = -(2**63)
    numbers = [(min_long,), (-1,), (2**62 + 7,)]
    results = evaluate_expressions(
        frame, numbers, "n long", floor_div(col("n"), 8), isin_integers("n", [min_long])
    )
    assert results == [(number // 8, number == min_long) for (number,) in numbers]
