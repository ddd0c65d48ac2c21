"""Tests for recurring loads: status reporting, varying batch sizes and incremental reruns."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import to_arrow, write_tables
from tests.comparing import sort_rows, collect_sorted_rows
from tests.conftest import SimulatedJobKill
from tests.examples import list_file_names, record, trip
from tripyard.plans.ingest import backlog, chunks
from tripyard.plans.ingest.attempts import run_attempt_summary
from tripyard.plans.quality.validation import run_quarantine_bad_trips
from tripyard.plans.warehouse.exports import export_trips_csv
from tripyard.plans.warehouse.restoring import restore_from_export, withdraw_datasource
from tripyard.plans.warehouse.totals import run_upsert_weekly_totals
from tripyard.schemas import RECORDS_SCHEMA, TRIP_FIELDS, TRIP_VALUES_SCHEMA
from tripyard.sources import inbox, table

OVERLONG_REGION = "Aster-on-Sea"
ALERT_COLUMNS = (
    "file_name",
    "kind",
    "attempts",
    "task_name",
    "try_no",
    "trips_added",
    "counts_added",
)


def loaded(warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.trips.read(), *TRIP_FIELDS)


def test_small_loads_are_compacted_and_keep_their_tags(warehouse, frame, monkeypatch):
    monkeypatch.setattr(table, "_SMALL_LOADS", 3)
    for trip_no in [*range(7), 0]:
        warehouse.trips.append(
            frame([trip(trip_no)], TRIP_VALUES_SCHEMA), tag=f"ride{trip_no}"
        )
    assert loaded(warehouse) == [trip(trip_no) for trip_no in range(7)]
    assert len(warehouse.trips.read().inputFiles()) <= 3


def test_incremental_and_replayed_loads_match_full_load(spark, warehouse, tmp_path):
    records = [(1, 1, *record(1)), (5, 1, *record(2, region=OVERLONG_REGION))]
    records += [(1, 2, *record(3)), (9, 1, *record(1)), (9, 2, *record(4, time="soon"))]
    null_key_trip = (*trip(7)[:-1], None)
    staged_rows = [
        (n, *row)
        for n, row in enumerate(
            [trip(2), null_key_trip, trip(1), trip(2, "x"), trip(3)]
        )
    ]
    for run, row_count in enumerate([2, 5, 5]):
        (input_dir := tmp_path / f"input{run}").mkdir()
        tables = {
            "raw_trips": records[:row_count],
            "trips_stg": staged_rows[:row_count],
        }
        data_dir = write_tables(input_dir, tables | {"trips_ldw": [(1, *trip(1))]})
        raw_df = backlog.run_load_raw_table(spark, data_dir, warehouse.path)
        violations_df = run_quarantine_bad_trips(spark, data_dir, warehouse.path)
        totals_df = run_upsert_weekly_totals(spark, data_dir, warehouse.path)

    assert collect_sorted_rows(raw_df, "origin_coord") == [
        ("POINT (1 45)",),
        ("POINT (1 45)",),
        ("POINT (3 45)",),
    ]
    assert collect_sorted_rows(violations_df) == [
        (5, 1, "long_region", True),
        (9, 2, "bad_time", True),
    ]
    assert collect_sorted_rows(warehouse.tables()["accepted"].read()) == [
        records[0],
        *records[2:4],
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), *RECORDS_SCHEMA.names) == [
        records[1],
        records[4],
    ]
    assert collect_sorted_rows(totals_df, "previous", "added", "total") == [
        (3, 2, len(loaded(warehouse)))
    ]


def test_chunk_file_with_overlong_text_is_not_staged(warehouse, tmp_path):
    (tmp_path / "consume").mkdir()
    for name, rows in {
        "a": [trip(1)],
        "b": [trip(2), trip(3, region=OVERLONG_REGION)],
    }.items():
        pq.write_table(
            to_arrow(rows, TRIP_VALUES_SCHEMA), tmp_path / "consume" / f"{name}.parquet"
        )
    assert collect_sorted_rows(
        chunks.stage_chunk_files(warehouse, str(tmp_path)), *TRIP_FIELDS
    ) == [trip(1)]
    assert list_file_names(tmp_path / "failed", "*.parquet") == ["processed_b.parquet"]


def test_stored_chunks_are_labelled_and_staged_exactly_once_on_retry(
    spark, warehouse, tmp_path, stop_before_commit
):
    records = [
        (1, 1, *record(1)),
        (1, 10_001, *record(1)),
        (2, 1, *record(2, region=OVERLONG_REGION)),
    ]
    files = [(file_id, "feed.csv", trip(1)[1]) for file_id in (1, 2)]
    data_dir = write_tables(tmp_path, {"raw_trips": records, "drop_files": files})
    stop_before_commit("trips_by_area_stg")
    with pytest.raises(SimulatedJobKill):
        chunks.run_chunks_to_staging(spark, data_dir, warehouse.path)
    staged_df = chunks.run_chunks_to_staging(spark, data_dir, warehouse.path)
    assert (
        collect_sorted_rows(staged_df, "target", "count")
        == [("trips", None)] * 2 + [("trips_by_area", 1)] * 2
    )
    assert collect_sorted_rows(warehouse.tables()["refused_files"].read()) == [
        (2, 2, "long_region")
    ]
    archived_df = spark.read.parquet(
        f"{warehouse.path}/chunks/done/*/chunks/trips.parquet"
    )
    expected_labels = [
        (1, "feed_05_07_2018_0"),
        (1, "feed_05_07_2018_1"),
        (2, "feed_05_07_2018_0"),
    ]
    assert (
        collect_sorted_rows(archived_df.select("file_id", "label").distinct())
        == expected_labels
    )


def test_restore_skips_malformed_files_and_is_idempotent(warehouse, frame, tmp_path):
    valid_trips = [trip(1, 'a\n"b", NA '), trip(1, "NA"), trip(2, time=None)]
    export_trips_csv(
        frame(
            [*valid_trips, *valid_trips, trip(3, region=OVERLONG_REGION)],
            TRIP_VALUES_SCHEMA,
        ),
        str(tmp_path),
    )
    (tmp_path / "current" / "stray.csv").write_text("region,datetime\nAster,\n")
    for _ in range(2):
        restored_df = restore_from_export(warehouse, str(tmp_path))
        assert collect_sorted_rows(restored_df, *TRIP_FIELDS) == sort_rows(valid_trips)
    [(path, error)] = collect_sorted_rows(
        warehouse.tables()["unrestored_files"].read(), "path", "error"
    )
    assert path.endswith("stray.csv") and error.startswith("missing_columns")
    assert collect_sorted_rows(
        warehouse.tables()["restore_quarantine"].read(), "region"
    ) == [(OVERLONG_REGION,)]


def test_withdrawing_datasource_removes_only_its_trips(
    warehouse, frame, stop_before_commit
):
    initial_trips = [trip(1, "bad"), trip(1, None), trip(2, "bad"), trip(3, "bad")]
    initial_trips.append(trip(4, "bad", time=None))
    warehouse.trips.append(frame(initial_trips, TRIP_VALUES_SCHEMA))
    raw_records = [
        record(1),
        record(2, "bad"),
        record(2, None),
        record(2, region=OVERLONG_REGION),
    ]
    raw_records += [
        record(2, "first"),
        record(2, "second"),
        record(4, time=None),
        record(5),
    ]
    records_df = frame(
        [(1, line_no, *fields) for line_no, fields in enumerate(raw_records)],
        RECORDS_SCHEMA,
    )
    stop_before_commit("trips_ldw")
    with pytest.raises(SimulatedJobKill):
        withdraw_datasource(warehouse.trips, records_df, "bad")
    assert loaded(warehouse) == sort_rows(initial_trips)
    for _ in range(2):
        withdraw_datasource(warehouse.trips, records_df, "bad")
        assert loaded(warehouse) == [trip(1, None), trip(2, "first")]
