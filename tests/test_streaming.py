"""Tests for streaming jobs under restarts, late-arriving records and mid-batch failures."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import to_arrow
from tests.comparing import sort_rows, collect_sorted_rows
from tests.conftest import SimulatedJobKill
from tests.examples import write_input_csv, list_file_names, record, trip
from tripyard.schemas import (
    AREA_BOXES_SCHEMA,
    ATTEMPTS_SCHEMA,
    DROP_FILES_SCHEMA,
    RECORD_TEXT_SCHEMA,
    TRIP_FIELDS,
)
from tripyard.sources.storage import generate_unique_name
from tripyard.streaming.ingest import LandTrips, MergeTrips
from tripyard.streaming.monitoring import OverdueFiles, StatusAlerts, build_file_events
from tripyard.streaming.summaries import (
    BoxCounts,
    LatestSource,
    SourceSessions,
    WeeklyTrips,
)

NOON = datetime(2018, 5, 7, 12)
WEEK = date(2018, 5, 7)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to a per-schema Parquet source and returns its stream."""

    def append_rows(rows: list, schema=RECORD_TEXT_SCHEMA):
        (source_dir := tmp_path / schema.names[0]).mkdir(exist_ok=True)
        pq.write_table(
            to_arrow(rows, schema), source_dir / f"{generate_unique_name()}.parquet"
        )
        return spark.readStream.schema(schema).parquet(str(source_dir))

    return append_rows


@pytest.fixture
def crash_then_restart(stop_before_commit):
    """Provide a helper that fails a streaming job before a table commit, then reruns it."""

    def run(job, stream_df, table_name: str) -> None:
        stop_before_commit(table_name)
        with pytest.raises(StreamingQueryException):
            job.catch_up(stream_df)
        job.catch_up(stream_df)

    return run


def make_attempt(
    attempt_id: int, file_id: int, outcome: str, try_no: int = 1, minutes: int = 0
) -> tuple:
    started_at = NOON + timedelta(minutes=minutes)
    return attempt_id, file_id, "load_counts", try_no, started_at, 1.0, outcome, None


def test_files_land_exactly_once_when_name_is_reused(
    warehouse, tmp_path, stop_before_commit
):
    job = LandTrips(warehouse)
    write_input_csv(
        tmp_path, "feed.csv", record(1), record(1, "later"), record(2, time="soon")
    )
    stop_before_commit("landed_trips")
    with pytest.raises(StreamingQueryException):
        job.watch(str(tmp_path), once=True)
    write_input_csv(tmp_path, "feed.csv", record(1))
    LandTrips(warehouse).watch(str(tmp_path), once=True)

    assert collect_sorted_rows(job.table.read()) == [(1, 1, *trip(1)), (2, 1, *trip(1))]
    assert collect_sorted_rows(warehouse.quarantine.read(), "file_id", "line_no") == [
        (1, 3)
    ]
    assert collect_sorted_rows(
        job.batch_log.read(), "status", "records", "rejected", "loaded"
    ) == [
        ("failed", None, None, None),
        ("success", 1, 0, 1),
        ("success", 3, 1, 1),
    ]
    assert (
        list_file_names(tmp_path)
        == list_file_names(tmp_path / "done")
        == ["feed.csv", "feed.csv"]
    )


def test_continuous_watch_deduplicates_against_full_history(
    warehouse, tmp_path, stop_before_commit, monkeypatch
):
    write_input_csv(tmp_path, "a.csv", record(1), record(2, time=None))
    stop_before_commit("merged_trips_batches")
    with pytest.raises(StreamingQueryException):
        MergeTrips(warehouse).watch(str(tmp_path))

    old_timestamp = "1999-01-01 00:00:00"
    late_records = [
        record(1, "later"),
        record(2, time=None),
        record(3, time=old_timestamp),
    ]
    sleep_calls = []

    def fake_sleep(seconds: int) -> None:
        if sleep_calls:
            raise SimulatedJobKill
        sleep_calls.append(seconds)
        write_input_csv(tmp_path, "b.csv", *late_records)
        os.utime(tmp_path / "consume" / "b.csv", (0, 0))

    monkeypatch.setattr("tripyard.streaming.ingest.sleep", fake_sleep)
    with pytest.raises(SimulatedJobKill):
        MergeTrips(warehouse).watch(str(tmp_path))
    expected = [trip(1), trip(2, time=None), trip(3, time=old_timestamp)]
    assert collect_sorted_rows(warehouse.trips.read(), *TRIP_FIELDS) == sort_rows(
        expected
    )
    assert sleep_calls == [30]


def test_weekly_trips_count_each_trip_once(warehouse, arrive, crash_then_restart):
    job = WeeklyTrips(warehouse)
    job.catch_up(arrive([record(1), record(1, "again"), record(2, time="soon")]))
    assert collect_sorted_rows(job.table.read()) == [("Aster", WEEK, 1)]
    crash_then_restart(
        job, arrive([record(1), record(1, region="Other"), record(3)]), job.name
    )
    assert collect_sorted_rows(job.table.read()) == [
        ("Aster", WEEK, 2),
        ("Other", WEEK, 1),
    ]


def test_late_arriving_trip_does_not_overwrite_latest_source(
    warehouse, arrive, crash_then_restart
):
    job = LatestSource(warehouse)
    job.catch_up(arrive([record(1, None), record(1, "b"), record(1, region="Other")]))
    crash_then_restart(
        job, arrive([record(2, "a", time="2018-01-01 00:00:00")]), job.name
    )
    assert collect_sorted_rows(job.table.read(), "region", "datasource", "qty") == [
        ("Aster", "b", 3),
        ("Other", "vans", 1),
    ]


def test_box_counts_accumulate_across_batches(warehouse, arrive, frame, as_if_large):
    bounds = {1: (0.0, 45.0, 1.0, 45.0), 2: (0.0, 0.0, 8.0, 46.0)}
    boxes = [(area_id, None, None, None, *box) for area_id, box in bounds.items()]
    job = BoxCounts(warehouse, frame(boxes, AREA_BOXES_SCHEMA))
    for batch in ([record(1)], [record(1), record(9)]):
        job.catch_up(arrive(batch))
    assert collect_sorted_rows(job.table.read()) == [(1, WEEK, 2, 0), (2, WEEK, 2, 3)]


def test_late_arriving_record_merges_two_sessions(
    warehouse, arrive, crash_then_restart
):
    def make_records_at(*hours: int) -> list[tuple]:
        return [record(1, time=f"2018-05-07 {hour:02}:00:00") for hour in hours]

    job = SourceSessions(warehouse)
    job.catch_up(arrive(make_records_at(0, 6, 12)))
    assert job.table.read().count() == 3
    crash_then_restart(job, arrive(make_records_at(3, 3)), job.name)
    sessions = collect_sorted_rows(
        job.table.read(), "first_trip", "last_trip", "records"
    )
    assert sessions == [
        (NOON.replace(hour=0), NOON.replace(hour=6), 4),
        (NOON, NOON, 1),
    ]


def test_each_event_alerts_once(warehouse, arrive, frame):
    job = StatusAlerts(warehouse, frame([(1, "a.csv", NOON)], DROP_FILES_SCHEMA))
    first_batch = [
        make_attempt(1, 1, "failed"),
        make_attempt(2, 1, "success"),
        make_attempt(2, 1, "success"),
    ]
    job.catch_up(arrive(first_batch, ATTEMPTS_SCHEMA))
    assert job.table.read().count() == 1
    job.catch_up(
        arrive([*first_batch, make_attempt(3, 9, "failed", try_no=3)], ATTEMPTS_SCHEMA)
    )
    alerts = collect_sorted_rows(job.table.read(), "attempt_id", "kind", "file_name")
    assert alerts == [(2, "finished", "a.csv"), (3, "failed", None)]


def test_files_are_overdue_until_on_time_load_is_recorded(warehouse, arrive):
    job = OverdueFiles(warehouse)

    def process_batch(file_ids: list[int], attempts: list[tuple]) -> list[tuple]:
        files_df = arrive(
            [(file_id, "a.csv", NOON) for file_id in file_ids], DROP_FILES_SCHEMA
        )
        job.catch_up(build_file_events(files_df, arrive(attempts, ATTEMPTS_SCHEMA)))
        return collect_sorted_rows(job.table.read(), "file_id", "delay_s")

    assert process_batch([1], [make_attempt(1, 2, "success", minutes=61)]) == [
        (1, None)
    ]
    assert process_batch([2], [make_attempt(2, 1, "success", minutes=60)]) == [
        (2, 3660)
    ]


def test_batch_of_many_files_avoids_one_task_per_file(
    spark, warehouse, tmp_path, monkeypatch
):
    for i in range(60):
        write_input_csv(tmp_path, f"{i}.csv", record(i))
    job, queries = LandTrips(warehouse), []
    original_start = job.start

    def start_and_capture_query(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(job, "start", start_and_capture_query)
    job.watch(str(tmp_path), once=True)
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ),
    )
    assert max(stage.numTasks for stage in stages) < 20
    assert job.table.read().count() == 60
