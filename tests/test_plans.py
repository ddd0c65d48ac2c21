"""Tests that physical plans retain the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted_rows
from tests.conftest import NO_BROADCASTS
from tests.examples import MONDAY, trip
from tripyard.operators import merging
from tripyard.operators.bloom import filter_size_bytes
from tripyard.operators.joins import BROADCAST_SETTING, salted_join
from tripyard.operators.merging import prefilter_by_month
from tripyard.plans.ingest.backlog import run_clean_trips
from tripyard.plans.ingest.chunks import run_chunk_split
from tripyard.plans.quality.timeliness import run_late_arrivals
from tripyard.schemas import TRIP_FIELDS, TRIP_KEY, TRIP_VALUES_SCHEMA
from tripyard.session import session_settings

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_prunes_to_batch_months_and_respects_broadcast_threshold(
    spark, warehouse, frame
):
    warehouse.trips.append(
        frame([trip(1), trip(2), trip(3, time=None)], TRIP_VALUES_SCHEMA)
    )
    batch_df = frame([trip(1)], TRIP_VALUES_SCHEMA)
    filtered_df = prefilter_by_month(warehouse.trips, batch_df, TRIP_KEY)
    assert len(filtered_df.inputFiles()) == filtered_df.count() == 1
    with session_settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in get_physical_plan(
            prefilter_by_month(warehouse.trips, batch_df, TRIP_KEY)
        )


def test_large_batch_still_prefilters_months_with_late_arrivals(
    spark, warehouse, frame
):
    late_time = "2017-01-01 00:00:00"
    history = [
        trip(trip_no, time=time)
        for trip_no in range(50)
        for time in (late_time, MONDAY)
    ]
    warehouse.trips.append(frame(history, TRIP_VALUES_SCHEMA))
    batch_df = frame(
        [trip(7, time=late_time), *map(trip, range(100, 200))], TRIP_VALUES_SCHEMA
    )
    with session_settings(spark, {BROADCAST_SETTING: str(filter_size_bytes(50))}):
        filtered_df = prefilter_by_month(warehouse.trips, batch_df, TRIP_KEY)
    assert collect_sorted_rows(filtered_df, *TRIP_FIELDS) == sorted(
        [trip(7, time=late_time), *map(trip, range(50))]
    )


def test_bloom_filter_excludes_trips_in_new_months(warehouse, frame, monkeypatch):
    late_time = "2017-01-01 00:00:00"
    original_sift = merging.sift
    sift_calls = []

    def sift_spy(df: DataFrame, keys_df: DataFrame, key, capacity: int) -> DataFrame:
        sift_calls.append((keys_df.count(), capacity))
        return original_sift(df, keys_df, key, capacity)

    monkeypatch.setattr(merging, "sift", sift_spy)
    warehouse.trips.append(
        frame(
            [trip(trip_no, time=late_time) for trip_no in range(9)], TRIP_VALUES_SCHEMA
        )
    )
    batch_df = frame(
        [trip(7, time=late_time), *map(trip, range(100))], TRIP_VALUES_SCHEMA
    )
    filtered_df = prefilter_by_month(warehouse.trips, batch_df, TRIP_KEY)
    assert sift_calls == [(1, 1)] and collect_sorted_rows(
        filtered_df, *TRIP_FIELDS
    ) == [trip(7, time=late_time)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_shuffles_each_side_once(spark, as_if_large, how):
    fact_df = spark.range(8000).selectExpr("id", "id % 3 AS key")
    plan = get_physical_plan(
        salted_join(fact_df, spark.range(400).toDF("key"), ["key"], how)
    )
    assert plan.count("Exchange") == len(re.findall("Exchange .*_salt", plan)) == 2
