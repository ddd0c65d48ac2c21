"""Tests that exports and restores keep partitions small even with few shuffle partitions configured."""

import pytest

from tests.comparing import sort_rows, max_partition_rows, collect_sorted_rows
from tests.examples import trip
from tripyard.operators.sizing import TASK_SETTING
from tripyard.plans.warehouse.exports import export_trips_csv
from tripyard.plans.warehouse.restoring import restore_from_export
from tripyard.schemas import TRIP_FIELDS, TRIP_VALUES_SCHEMA
from tripyard.session import session_settings
from tripyard.sources.table import Table

SOURCES = ["a" + "\nb" * (n % 4) for n in range(1_000)]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("tripyard.sources.lines._LINES_PER_BLOCK", 7)
    with session_settings(
        spark, {TASK_SETTING: 30_000, "spark.sql.shuffle.partitions": 1}
    ):
        yield


def test_restore_deduplicates_in_small_partitions(
    warehouse, frame, tmp_path, monkeypatch
):
    def append_and_record_size(table, df):
        max_partition_sizes.append(max_partition_rows(df))
        return original_append(table, df)

    max_partition_sizes = []
    original_append = Table.append
    trips = [
        trip(n, source, time=f"{2000 + n % 20}-05-07 08:00:00")
        for n, source in enumerate(SOURCES)
    ]
    assert (
        export_trips_csv(frame(trips * 2, TRIP_VALUES_SCHEMA), str(tmp_path)).count()
        == 2_000
    )
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", append_and_record_size)
        restored_df = restore_from_export(warehouse, str(tmp_path))
    assert max(max_partition_sizes) < 200
    assert collect_sorted_rows(restored_df, *TRIP_FIELDS) == sort_rows(trips)
    assert collect_sorted_rows(
        restore_from_export(warehouse, str(tmp_path))
    ) == collect_sorted_rows(restored_df)
