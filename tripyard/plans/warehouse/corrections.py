"""Applying corrected labels to trips that are already loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from tripyard.functions.clock import month_label
from tripyard.functions.keys import all_of, any_null
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import prefilter_by_month, find_new_rows
from tripyard.schemas import LABELS, TRIP_FIELDS, TRIP_KEY
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, materialize_with_metrics
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse


def upsert_trip_labels(table: Table, batch: DataFrame) -> DataFrame:
    """Update the region and datasource of existing trips from the batch, and insert new trips.

    The batch is deduplicated by trip key, keeping the highest id. Rows with a null key column are
    ignored, and a null label never overwrites a value. Only month partitions with updates are
    rewritten, in the same commit as the inserts. Returns the table with each row's ``action`` and
    ``old_id``.
    """
    latest = F.max(struct("id", *LABELS))
    corrections = materialize_with_metrics(
        batch.where(~any_null(TRIP_KEY))
        .groupBy(*TRIP_KEY)
        .agg(*(latest[name].alias(f"new_{name}") for name in LABELS))
    )
    existing = materialize(prefilter_by_month(table, corrections.rows, TRIP_KEY))
    new_labels = {name: coalesce(f"new_{name}", name) for name in LABELS}
    is_unchanged = all_of(
        value.eqNullSafe(col(name)) for name, value in new_labels.items()
    )
    updates = materialize_with_metrics(
        lookup_join(existing, corrections, TRIP_KEY)
        .where(~is_unchanged)
        .withColumns(new_labels)
        .select("id", *TRIP_FIELDS)
    )
    inserts = find_new_rows(corrections.rows, existing, TRIP_KEY).withColumnsRenamed(
        {f"new_{name}": name for name in LABELS}
    )

    months = set(updates.rows.agg(collect_set(month_label("datetime"))).first()[0])
    unchanged = lookup_join(
        table.read(months), updates.select("id"), ["id"], "left_anti"
    )
    previous_max_id = table.max_id()
    merged = unchanged.unionByName(updates.rows).unionByName(
        inserts, allowMissingColumns=True
    )
    table.replace(merged, months=months)

    is_existing = col("id") <= previous_max_id
    action = (
        when(~is_existing, "inserted")
        .when(col("changed"), "updated")
        .otherwise("unchanged")
    )
    change_flags = updates.select("id", lit(True).alias("changed"))
    return lookup_join(table.read(), change_flags, ["id"], "left").select(
        "id",
        when(is_existing, col("id")).alias("old_id"),
        action.alias("action"),
        *TRIP_FIELDS,
    )


def run_upsert_trip_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the staged batch as corrections to a copy of the warehouse."""
    warehouse = Warehouse(spark, output_dir, check_widths=False)
    warehouse.copy_trips(data_dir)
    return upsert_trip_labels(warehouse.trips, read_input(spark, data_dir, "trips_stg"))
