"""Tests for warehouse upserts, weekly totals, exports, the star schema and duplicate screening."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import length

from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    query_rows,
)
from tests.examples import trip
from tripyard.operators import surrogates
from tripyard.plans.warehouse import reshaping, screening
from tripyard.plans.warehouse.corrections import upsert_trip_labels
from tripyard.plans.warehouse.exports import export_trips_csv
from tripyard.plans.warehouse.totals import WEEKLY_TOTALS_SCHEMA, add_to_weekly_totals
from tripyard.schemas import (
    LONG,
    STRING,
    TRIP_KEY,
    TRIP_VALUES_SCHEMA,
    TRIPS_SCHEMA,
    schema,
)

JUNE = "2018-06-04 00:00:00"


def test_upsert_rewrites_only_affected_months_and_is_idempotent(warehouse, frame):
    table = warehouse.trips
    table.append(
        frame([(1, *trip(1)), (2, *trip(2)), (3, *trip(3, time=JUNE))], TRIPS_SCHEMA)
    )
    june_files = set(table.read({"2018-06"}).inputFiles())
    batch = [
        (1, *trip(1, "old")),
        (2, *trip(1, "new", region=None)),
        (3, *trip(4, time=JUNE)),
    ]
    result_df = upsert_trip_labels(table, frame(batch, TRIPS_SCHEMA))
    assert collect_sorted_rows(
        result_df, "old_id", "action", "region", "datasource"
    ) == [
        (None, "inserted", "Aster", "vans"),
        (1, "updated", "Aster", "new"),
        (2, "unchanged", "Aster", "vans"),
        (3, "unchanged", "Aster", "vans"),
    ]
    assert june_files < set(table.read().inputFiles())
    rerun_df = upsert_trip_labels(table, frame(batch, TRIPS_SCHEMA))
    assert collect_sorted_rows(rerun_df, "action") == [("unchanged",)] * 4


def test_weekly_totals_count_each_batch_once(warehouse, frame):
    table = warehouse.table("totals", WEEKLY_TOTALS_SCHEMA)
    batches = {"a": [trip(1)], "b": [trip(2), trip(3, time=JUNE)]}
    for tag in "abab":
        add_to_weekly_totals(table, frame(batches[tag], TRIP_VALUES_SCHEMA), tag)
    assert collect_sorted_rows(table.read()) == [
        ("Aster", date(2018, 5, 7), 1, 1, 2),
        ("Aster", date(2018, 6, 4), 0, 1, 1),
    ]


def test_export_is_partitioned_by_month(frame, tmp_path):
    export_trips_csv(
        frame([trip(1), trip(2, time=None)], TRIP_VALUES_SCHEMA), str(tmp_path)
    )
    csv_by_partition = {
        path.parent.name: path.read_text() for path in tmp_path.glob("current/*/*.csv")
    }
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    assert csv_by_partition == {
        "month=2018-05": f"{header}Aster,POINT (1 45),POINT (8 46),2018-05-07 08:00:00,vans\n",
        "month=unknown": f"{header}Aster,POINT (2 45),POINT (8 46),,vans\n",
    }


def test_star_schema_round_trips_all_rows(spark, data_dir):
    trips_df = reshaping.run_trip_star_schema(spark, data_dir)
    assert_matches_sql(
        trips_df.drop(*reshaping.STAR_KEYS), data_dir, "SELECT * FROM trips_ldw"
    )
    rows = trips_df.collect()
    for dim_rows in (
        {(row.region_key, row.region) for row in rows},
        {(row.datasource_key, row.datasource) for row in rows},
        {(row.origin_key, row.lat_origin, row.long_origin) for row in rows}
        | {
            (row.destination_key, row.lat_destination, row.long_destination)
            for row in rows
        },
    ):
        assert (
            len(dim_rows)
            == len({row[0] for row in dim_rows})
            == len({row[1:] for row in dim_rows})
        )
        assert all(
            (key is None) == (set(values) == {None}) for key, *values in dim_rows
        )


def test_surrogate_keys_are_unique_and_stable_under_hash_collisions(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(
        surrogates, "key_hash", lambda columns: length(columns[0]).cast("long")
    )
    table = warehouse.table("names", schema(id=LONG, name=STRING))

    def assign_keys(*names: str | None) -> dict:
        names_df = frame([(name,) for name in names], "name string")
        lookup_df = surrogates.extend_lookup(table, names_df).rows
        return dict(
            collect_sorted_rows(
                surrogates.with_surrogate_key(names_df, lookup_df, "id"), "name", "id"
            )
        )

    first_keys = assign_keys("b", "c", "c", "long", None)
    second_keys = assign_keys("a", "b", "c", "long", None)
    assert first_keys.items() < second_keys.items() and second_keys[None] is None
    assert len(set(second_keys.values())) == 5 and table.read().count() == 4


def test_screening_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    maybe_known = dict(
        screening.run_approx_known_trips(spark, data_dir, str(tmp_path)).collect()
    )
    key_columns = ", ".join(TRIP_KEY)
    loaded_keys = query_rows(data_dir, f"SELECT {key_columns} FROM trips_ldw")
    staged_rows = query_rows(data_dir, f"SELECT id, {key_columns} FROM trips_stg")
    assert sorted(maybe_known) == [row[0] for row in sort_rows(staged_rows)]
    positives = {row[1:] for row in staged_rows if maybe_known[row[0]]}
    negatives = {
        row[1:] for row in staged_rows if not maybe_known[row[0]] and None not in row
    }
    assert not any(None in key for key in positives) and not negatives & {
        *loaded_keys,
        *positives,
    }
    assert len(positives - set(loaded_keys)) <= 0.01 * len(negatives) + 2
    stored_bytes = sum(
        path.stat().st_size for path in Path(tmp_path).rglob("*.parquet")
    )
    assert stored_bytes <= 2.5 * len(loaded_keys) + 10_000
