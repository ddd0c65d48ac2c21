"""Exact weekly totals, and reconciliation of the partial counts appended to the weekly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripyard.operators.counting import count_by_monday, count_by_week
from tripyard.operators.merging import prefilter_by_month, find_new_rows
from tripyard.schemas import DATE, LONG, STRING, TRIP_FIELDS, TRIP_KEY, schema
from tripyard.sources.inputs import read_input
from tripyard.sources.storage import generate_unique_name
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

WEEKLY_TOTALS_SCHEMA = schema(
    region=STRING, week_start=DATE, previous=LONG, added=LONG, total=LONG
)


def add_to_weekly_totals(table: Table, trips: DataFrame, tag: str) -> None:
    """Add newly loaded trips to a ``WEEKLY_TOTALS_SCHEMA`` table without recounting the warehouse.

    ``tag`` is the batch's idempotency key, so reapplying a batch is a no-op. ``previous`` holds
    each row's total before the latest batch.
    """
    join_keys = ["region", "week_start"]
    previous = table.read().select(*join_keys, col("total").alias("previous"))
    added = count_by_monday(trips).withColumnRenamed("trips", "added")
    merged = previous.join(added, join_keys, "full").fillna(0, ["previous", "added"])
    table.replace(merged.withColumn("total", col("previous") + col("added")), tag)


def merge_with_totals(
    warehouse: Warehouse, staged: DataFrame, baseline_max_id: int
) -> DataFrame:
    """Append the new staged trips, add only those to ``weekly_totals`` and return that table.

    Staged trips are deduplicated by trip key against rows up to ``baseline_max_id``, and by all
    trip fields (null-safe) against later rows, so overlapping batches give the same result as a
    single batch. Totals are committed with their merge's tag, so a rerun after an interruption
    applies any missed update.
    """
    trips = warehouse.trips
    totals = warehouse.table("weekly_totals", WEEKLY_TOTALS_SCHEMA)

    def sync_totals() -> None:
        tag = trips.last_tag()
        if not totals.exists():
            add_to_weekly_totals(totals, trips.read(), tag)
        elif tag and (last_batch := trips.loaded(tag)).count:
            add_to_weekly_totals(totals, last_batch.rows, tag)

    sync_totals()
    existing = prefilter_by_month(trips, staged, TRIP_KEY)
    is_baseline = col("id") <= baseline_max_id
    new_trips = find_new_rows(
        staged.select(*TRIP_FIELDS).distinct(), existing.where(is_baseline), TRIP_KEY
    )
    trips.append(
        find_new_rows(
            new_trips, existing.where(~is_baseline), TRIP_FIELDS, null_safe=True
        ),
        generate_unique_name(),
    )
    sync_totals()
    return totals.read()


def reconcile_weekly_counts(trips: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Compare the summed partial counts for each region and week with the actual trip count.

    ``status`` is ``missing`` if there are no partial counts, ``orphan`` if there are no trips, and
    otherwise ``equal``, ``over`` or ``under``.
    """
    join_keys = ["region", "weekofyear"]
    true_counts = count_by_week(trips).withColumnRenamed("count", "true_count")
    partial_totals = (
        partial_counts.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("partial_rows"), F.sum("count").alias("partial_sum"))
    )
    difference = col("partial_sum") - col("true_count")
    status = (
        when(col("partial_rows") == 0, "missing")
        .when(col("true_count") == 0, "orphan")
        .when(difference == 0, "equal")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    joined = true_counts.join(partial_totals, join_keys, "full").fillna(0)
    return joined.withColumns({"difference": difference, "status": status})


def run_upsert_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the staged batch into a copy of the warehouse and update its weekly totals."""
    warehouse = Warehouse(spark, output_dir, check_widths=False)
    baseline_max_id = warehouse.copy_trips(data_dir)
    return merge_with_totals(
        warehouse, read_input(spark, data_dir, "trips_stg"), baseline_max_id
    )


def run_reconcile_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekly table against the warehouse's trips."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return reconcile_weekly_counts(
        trips, read_input(spark, data_dir, "trips_by_area_ldw")
    )
