"""Tests for stored tables, scratch space, the inbox, CSV files and the SQL database."""

import os
import random
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tests.comparing import collect_sorted_rows
from tests.conftest import SimulatedJobKill
from tests.examples import write_input_csv, list_file_names, trip
from tripyard.plans.warehouse.exports import append_to_database
from tripyard.schemas import LONG, TRIP_FIELDS, TRIP_VALUES_SCHEMA, TRIPS_SCHEMA, schema
from tripyard.session import session_settings
from tripyard.sources.database import (
    PROPERTY_PREFIX,
    TIMES_SETTING,
    URL_SETTING,
    Database,
)
from tripyard.sources.database import create_embedded_database, get_session_database
from tripyard.sources.inbox import CLAIM_SETTING, Inbox
from tripyard.sources.lines import (
    number_lines,
    scan_in_fixed_splits,
    scan_lines,
    compute_split_metadata,
)
from tripyard.sources.scratch import (
    materialize,
    scratch_scope,
    shared_root,
    materialize_with_metrics,
)
from tripyard.sources.storage import Storage
from tripyard.sources.table import Table

JUNE = "2018-06-01 00:00:00"


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.trips.read().schema.simpleString() == TRIPS_SCHEMA.simpleString()
    assert warehouse.trips.read().count() == 0


def test_ids_are_unique_and_increase_across_loads(warehouse, frame, as_if_large):
    df = frame(
        [trip(i, time=JUNE if i % 2 else None) for i in range(50)], TRIP_VALUES_SCHEMA
    )
    first_ids = collect_sorted_rows(warehouse.trips.append(df).rows, "id")
    warehouse.trips.clear()
    second_ids = collect_sorted_rows(warehouse.trips.append(df).rows, "id")
    assert len(set(first_ids + second_ids)) == 100
    assert (0,) < min(first_ids) and max(first_ids) < min(second_ids)


def test_task_retries_do_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    df = (
        spark.range(0, 50_000, numPartitions=4)
        .toDF("n")
        .mapInArrow(fail_first_attempt, "n long")
    )
    table = Table(spark, str(tmp_path), schema(id=LONG, n=LONG))
    assert table.append(df).count == 50_000
    agg_exprs = count("*"), count_distinct("id"), count_distinct("n"), F.max("id")
    assert collect_sorted_rows(table.read().agg(*agg_exprs)) == [
        (50_000, 50_000, 50_000, table.max_id())
    ]


def test_tagged_append_is_idempotent(warehouse, frame):
    for trip_no, tag in [(1, "a"), (2, "b-a"), (3, "a")]:
        loaded = warehouse.trips.append(frame([trip(trip_no)], TRIP_VALUES_SCHEMA), tag)
    assert collect_sorted_rows(loaded.rows, *TRIP_FIELDS) == [trip(1)]
    assert collect_sorted_rows(warehouse.trips.read(), *TRIP_FIELDS) == [
        trip(1),
        trip(2),
    ]


def test_failed_load_leaves_table_unchanged(warehouse, frame, stop_before_commit):
    warehouse.trips.append(frame([trip(1)], TRIP_VALUES_SCHEMA))
    stop_before_commit("trips_ldw")
    with pytest.raises(SimulatedJobKill):
        warehouse.trips.replace(frame([trip(2)], TRIP_VALUES_SCHEMA))
    assert collect_sorted_rows(warehouse.trips.read(), *TRIP_FIELDS) == [trip(1)]
    [orphaned_path] = warehouse.trips.superseded()
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(orphaned_path), *TRIP_FIELDS
    ) == [trip(2)]


def test_month_partitions_are_read_and_replaced_independently(warehouse, frame):
    table = warehouse.trips
    table.append(
        frame([trip(1), trip(2, time=JUNE), trip(3, time=None)], TRIP_VALUES_SCHEMA)
    )
    assert len(table.read({"unknown"}).inputFiles()) == 1
    snapshot_df = table.read()
    table.replace(frame([trip(4, time=JUNE)], TRIP_VALUES_SCHEMA), months={"2018-06"})
    assert collect_sorted_rows(table.read(), "lat_origin") == [("1",), ("3",), ("4",)]
    assert collect_sorted_rows(snapshot_df, "lat_origin") == [("1",), ("2",), ("3",)]


def test_append_rejects_invalid_types_and_tags(warehouse, frame):
    df = frame([trip(1)], TRIP_VALUES_SCHEMA)
    with pytest.raises(TypeError):
        warehouse.trips.append(df.withColumn("datetime", lit("soon")))
    with pytest.raises(ValueError):
        warehouse.trips.append(df, tag="../elsewhere")


def test_append_detects_concurrent_writer(warehouse, frame, monkeypatch):
    original_write = Table._write

    def write_with_concurrent_commit(table, *args):
        warehouse.trips.clear()
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        warehouse.trips.append(frame([trip(1)], TRIP_VALUES_SCHEMA))


def test_tables_can_be_queried_in_sql(spark, warehouse, frame):
    warehouse.trips.append(frame([trip(1), trip(2)], TRIP_VALUES_SCHEMA))
    warehouse.register_views()
    assert collect_sorted_rows(
        spark.sql("SELECT region, count(*) FROM trips_ldw GROUP BY 1")
    ) == [("Aster", 2)]


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    storage = Storage(spark, shared_root(spark))
    outer_result = materialize_with_metrics(
        spark.range(3).select(lit("x" * 1000).alias("text"))
    )
    with scratch_scope(spark):
        [scoped_path] = materialize_with_metrics(
            spark.range(3).coalesce(1)
        ).rows.inputFiles()
        assert shared_root(spark).removeprefix(
            "file:"
        ) in scoped_path and storage.exists(scoped_path)
    assert not storage.exists(scoped_path)
    assert (
        outer_result.rows.count() == outer_result.count == 3
        and outer_result.size > 3000
    )


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Storage(spark, str(tmp_path)).move(f"{tmp_path}/a", f"{tmp_path}/b")
    assert (tmp_path / "b").read_text() == "b"


@pytest.mark.parametrize("moves_before_stop", range(6))
def test_inbox_recovers_from_crash_at_any_move(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    for name in ("x/a.csv", "y/a.csv", "b.csv.tmp"):
        write_input_csv(tmp_path, name, header=name)
    inbox = Inbox(spark, str(tmp_path), r".*\.csv")
    contents_by_tag = {}

    def process_claims() -> None:
        for claim in inbox.claims():
            contents_by_tag.setdefault(
                claim.tag, [path.read_text() for path in Path(claim.folder).iterdir()]
            )
            inbox.archive(claim)

    original_rename = Storage._rename
    remaining_moves = iter(range(moves_before_stop))

    def rename_or_crash(*args) -> None:
        if next(remaining_moves, None) is None:
            raise SimulatedJobKill
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(Storage, "_rename", rename_or_crash)
        process_claims()
    process_claims()
    assert sorted(text for texts in contents_by_tag.values() for text in texts) == [
        "x/a.csv\n",
        "y/a.csv\n",
    ]
    assert list_file_names(tmp_path / "done") == ["a.csv", "a.csv"]
    assert list_file_names(tmp_path / "consume", "*.*") == ["b.csv.tmp"]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for file_id in (1, 2):
        write_input_csv(
            tmp_path, f"{file_id}_a.csv", *map(str, range(2, 3001)), header="1"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        scanned_df = scan_lines(spark.read, f"{tmp_path}/consume")
        assert scanned_df.select("file_name", "split_start").distinct().count() > 10
        numbered_df = number_lines(scanned_df, compute_split_metadata(scanned_df))
        actual = collect_sorted_rows(numbered_df, "file_id", "line_no", "line_text")
    assert actual == [
        (file_id, n, str(n)) for file_id in (1, 2) for n in range(1, 3001)
    ]


def test_line_numbering_fails_if_splits_change(spark, tmp_path):
    write_input_csv(tmp_path, "1_a.csv", *map(str, range(2, 3001)), header="1")
    scanned_df = scan_lines(spark.read, f"{tmp_path}/consume")
    numbered_df = number_lines(scanned_df, compute_split_metadata(scanned_df))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with pytest.raises(SparkRuntimeException, match="the splits changed"):
            numbered_df.collect()


def test_fixed_splits_ignore_session_config_changes(spark, tmp_path):
    for file_id in range(1, 5):
        write_input_csv(tmp_path, f"{file_id}_a.csv", "2", header="1")
    scanned_df = scan_in_fixed_splits(spark, f"{tmp_path}/consume")
    numbered_df = number_lines(scanned_df, compute_split_metadata(scanned_df))
    assert numbered_df.sparkSession is spark
    for config_key in (
        "spark.sql.leafNodeDefaultParallelism",
        "spark.sql.files.maxPartitionBytes",
    ):
        with session_settings(spark, {config_key: "1"}):
            assert (
                collect_sorted_rows(numbered_df, "line_no", "line_text")
                == [(1, "1")] * 4 + [(2, "2")] * 4
            )


@pytest.mark.parametrize("repeats, appended", [(1, 1), (3, 0)])
def test_repeated_task_commit_does_not_duplicate_rows(
    spark, frame, monkeypatch, repeats, appended
):
    original_write = Database._write
    remaining_repeats = iter(range(repeats))

    def write_with_duplicates(database, df, *args) -> None:
        original_write(database, df, *args)
        if not df.isEmpty() and next(remaining_repeats, None) is not None:
            original_write(database, df, *args)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database = create_embedded_database(spark)
    with (
        nullcontext()
        if appended
        else pytest.raises(RuntimeError, match="nothing was appended")
    ):
        database.append(frame([(1, *trip(1))], TRIPS_SCHEMA), "trips")
    assert (
        collect_sorted_rows(database.read(spark, "trips", TRIPS_SCHEMA))
        == [(1, *trip(1))] * appended
    )


def test_database_append_preserves_existing_rows(spark, frame):
    database = create_embedded_database(spark)
    rows = [
        (1, *trip(1, time="2018-03-25 02:30:00")),
        (2, *trip(2, source="", region=None)),
    ]
    for row in rows:
        stored_df = append_to_database(frame([row], TRIPS_SCHEMA), database, "trips")
    assert collect_sorted_rows(stored_df) == rows


@pytest.mark.parametrize(
    "mode, column_type", [("cast", "timestamp"), ("text", "string")]
)
def test_configured_database_preserves_timestamps_in_any_time_zone(
    spark, frame, mode, column_type
):
    # Timestamps around DST transitions. Derby's timestamp type can't store the DST gap, so that needs text mode.
    timestamps = ["2018-10-28 00:30:00.25", "2018-10-28 02:30:00", None]
    timestamps += ["2018-03-25 02:30:00"] * (mode == "text")
    rows = [
        (trip_id, *trip(trip_id, time=timestamp))
        for trip_id, timestamp in enumerate(timestamps)
    ]
    url = create_embedded_database(spark).url.removesuffix(";create=true")
    settings = {
        URL_SETTING: url,
        TIMES_SETTING: mode,
        f"{PROPERTY_PREFIX}create": "true",
    }
    with session_settings(spark, settings):
        database = get_session_database(spark)
    timezone_cls = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Prague"))
    try:
        stored_df = materialize(
            append_to_database(frame(rows, TRIPS_SCHEMA), database, "trips")
        )
    finally:
        timezone_cls.setDefault(original_timezone)
    assert collect_sorted_rows(stored_df) == rows
    assert dict(spark.read.jdbc(url, "trips").dtypes)["datetime"] == column_type


@pytest.mark.parametrize(
    "settings, sizes", [({}, [2, 8, 10]), ({CLAIM_SETTING: 5}, [5] * 4)]
)
def test_claim_size_grows_with_backlog_unless_configured(
    spark, tmp_path, monkeypatch, settings, sizes
):
    monkeypatch.setattr("tripyard.sources.inbox.DEFAULT_FILES_PER_CLAIM", 2)
    for i in range(20):
        write_input_csv(tmp_path, f"{i:02}.csv")
    with session_settings(spark, settings):
        inbox = Inbox(spark, str(tmp_path), r".*\.csv")
    claimed_batches = []
    for claim in inbox.claims():
        claimed_batches.append(collect_sorted_rows(claim.files))
        inbox.archive(claim)
    assert list(map(len, claimed_batches)) == sizes
    assert sum(claimed_batches, []) == [(i + 1, f"{i:02}.csv") for i in range(20)]


@pytest.mark.parametrize("prefix", ["", "file:", "file://", None])
def test_storage_lists_and_moves_files_for_any_path_format(
    spark, tmp_path, monkeypatch, prefix
):
    names = ["a b.csv", "inner/100%25.csv"]
    for name in names:
        write_input_csv(tmp_path, name)
    root = os.path.relpath(tmp_path) if prefix is None else f"{prefix}{tmp_path}"
    storage, jvm_paths = Storage(spark, root), []
    to_jvm_path = storage._path
    monkeypatch.setattr(
        storage, "_path", lambda path: jvm_paths.append(path) or to_jvm_path(path)
    )
    assert sorted(storage.walk(f"{root}/consume")) == names
    storage.move_all(
        (f"{root}/consume/{name}", f"{root}/done/{name}") for name in names
    )
    assert sorted(storage.walk(root)) == [f"done/{name}" for name in names]
    assert any(path.endswith(".csv") for path in jvm_paths) == (prefix is None)
