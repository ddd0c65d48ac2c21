"""Tests for warehouse ingestion from landing directories and buckets, including crash recovery."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import to_arrow
from tests.comparing import collect_sorted_rows
from tests.conftest import SimulatedJobKill
from tests.examples import list_file_names, record, trip
from tripyard.plans.ingest import backlog, recovery
from tripyard.plans.ingest.chunks import stage_chunk_files
from tripyard.schemas import (
    RECORDS_SCHEMA,
    TRIP_FIELDS,
    TRIP_VALUES_SCHEMA,
    WEEKLY_VALUES_SCHEMA,
)
from tripyard.sources.warehouse import Warehouse


def loaded(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.trips.read(), *TRIP_FIELDS)


def test_chunk_files_are_routed_archived_and_staged_exactly_once(
    warehouse, tmp_path, stop_before_commit
):
    (landing_dir := tmp_path / "consume").mkdir()
    trips = to_arrow([trip(1), trip(1)], TRIP_VALUES_SCHEMA)
    pq.write_table(
        trips.select(sorted(trips.column_names)), landing_dir / "feed_0.parquet"
    )
    weekly_file_name = "feed_df_week_of_year_by_area_0.parquet"
    pq.write_table(
        to_arrow([("Aster", 19, 2)], WEEKLY_VALUES_SCHEMA),
        landing_dir / weekly_file_name,
    )

    stop_before_commit("trips_by_area_stg")
    with pytest.raises(SimulatedJobKill):
        stage_chunk_files(warehouse, str(tmp_path))
    staged_df = stage_chunk_files(warehouse, str(tmp_path))
    assert collect_sorted_rows(staged_df, "target", "lat_origin", "count") == [
        ("trips", "1", None),
        ("trips", "1", None),
        ("trips_by_area", None, 2),
    ]
    archived_files = list_file_names(tmp_path / "done", "*.parquet")
    assert archived_files == [
        "processed_feed_0.parquet",
        f"processed_{weekly_file_name}",
    ]
    assert stage_chunk_files(warehouse, str(tmp_path)).count() == 0


def test_raw_load_quarantines_records_exceeding_length_limits(warehouse, frame):
    oversized_record = (2, 1, *record(2, region="Aster      "))
    for batch in ([(1, 1, *record(1))], [oversized_record, (2, 2, *record(1))]):
        backlog.append_raw_records(warehouse, frame(batch, RECORDS_SCHEMA))
    assert (
        collect_sorted_rows(backlog.raw_table(warehouse).read(), "origin_coord")
        == [("POINT (1 45)",)] * 2
    )
    assert collect_sorted_rows(warehouse.quarantine.read()) == [
        (*oversized_record, "long_region")
    ]


def test_resumed_recovery_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    baseline, interrupted = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("a", "b")
    )
    report_df = recovery.run_resume_failed_loads(spark, awkward_dir, baseline.path)
    stop_before_commit("quarantine")
    with pytest.raises(SimulatedJobKill):
        recovery.run_resume_failed_loads(spark, awkward_dir, interrupted.path)
    for _ in range(2):
        recovery.run_resume_failed_loads(spark, awkward_dir, interrupted.path)
    assert loaded(interrupted) == loaded(baseline)
    assert (
        interrupted.quarantine.read().count()
        == sum(row.rejected for row in report_df.collect())
        > 0
    )
