"""End-to-end CLI tests, from file ingestion to reporting."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import to_arrow
from tests.examples import record, trip
from tripyard.cli import main
from tripyard.schemas import REJECTED_RECORDS_SCHEMA, TRIP_VALUES_SCHEMA


def test_chunks_are_staged_and_merged_in_two_steps(warehouse, tmp_path, capsys):
    (tmp_path / "consume").mkdir()
    pq.write_table(
        to_arrow([trip(1), trip(1)], TRIP_VALUES_SCHEMA),
        tmp_path / "consume" / "a.parquet",
    )
    main(["stage", str(tmp_path), warehouse.path])
    for expected_count in (1, 0):
        main(["merge", warehouse.path])
        assert (
            f"{expected_count} trips and 0 weekly counts added"
            in capsys.readouterr().out
        )


def test_compaction_preserves_rows_and_tags_and_lists_unreferenced_dirs(
    warehouse, frame, capsys
):
    batches = {
        tag: frame([(1, 1, *record(1), tag)], REJECTED_RECORDS_SCHEMA) for tag in "ab"
    }
    for tag, batch_df in batches.items():
        warehouse.reject(batch_df, tag)
    main(["tidy", warehouse.path])
    unreferenced_dirs = capsys.readouterr().out.split()
    warehouse.reject(batches["a"], "a")
    [active_file] = warehouse.quarantine.read().inputFiles()
    assert len(unreferenced_dirs) == 2 and not any(
        directory in active_file for directory in unreferenced_dirs
    )
    main(
        [
            "sql",
            warehouse.path,
            "SELECT min(problem) || max(problem) || count(*) FROM quarantine",
        ]
    )
    assert "ab2" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["live_box_counts", "overdue_files"])
def test_follow_streams_data_directory_into_live_table(
    warehouse, awkward_dir, tmp_path, name
):
    for table_path in Path(awkward_dir).iterdir():
        (tmp_path / table_path.name).mkdir()
        shutil.copy(table_path, tmp_path / table_path.name)
    main(["follow", str(tmp_path), warehouse.path, name, "--once"])
    assert warehouse.tables()[name].read().count() > 0


@pytest.mark.parametrize(
    "job, parameter, complaint",
    [
        ("no_such_job", "k=1", "there is no job"),
        ("top_routes", "n=1", "unknown parameter"),
        ("top_routes", "k=few", "whole number"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, job, parameter, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", job, "unused", parameter])
