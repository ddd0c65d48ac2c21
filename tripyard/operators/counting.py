"""Weekly trip counts per region, shared by loads, reports and models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tripyard.functions.clock import iso_week, iso_year, week_start


def filter_countable_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null ``region`` and ``datetime``."""
    return trips.where(isnotnull("region") & isnotnull("datetime"))


def count_by_week(
    trips: DataFrame, *group_cols: str, with_year: bool = False
) -> DataFrame:
    """Count trips by ``group_cols``, region and ISO week, skipping null regions and timestamps.

    The same week number is grouped across years, unless ``with_year`` adds ``iso_year`` to the key.
    """
    year_cols = [iso_year("datetime").alias("iso_year")] if with_year else []
    return (
        filter_countable_trips(trips)
        .groupBy(
            *group_cols, "region", *year_cols, iso_week("datetime").alias("weekofyear")
        )
        .count()
    )


def count_by_monday(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by region and ``week_start``, skipping null regions and timestamps."""
    return (
        filter_countable_trips(trips)
        .groupBy("region", week_start("datetime").alias("week_start"))
        .agg(count("*").alias("trips"))
    )


def fill_gaps(
    counts: DataFrame, date_col: str, step_days: int, reach: int | None = None
) -> DataFrame:
    """Fill gaps in each region's ``date_col`` with rows of 0 ``trips``, one every ``step_days``.

    ``reach`` limits the rows added at each end of a gap. Windows of up to that length are
    unaffected, and an outlier date in year 1 does not generate two thousand years of rows.
    """
    next_date = lead(date_col).over(Window.partitionBy("region").orderBy(date_col))
    with_gaps = counts.withColumn(
        "gap", coalesce(datediff(next_date, date_col) - step_days, lit(0))
    )
    zero = lit(0)
    gap = col("gap")
    step = lit(step_days)
    offsets = sequence(zero, gap, step)
    if reach is not None:
        head = sequence(zero, least(gap, step * reach), step)
        tail = sequence(greatest(gap - step * (reach - 1), zero), gap, step)
        offsets = array_union(head, tail)
    filled = with_gaps.withColumn("offset", explode(offsets))
    trip_count = when(col("offset") == 0, col("trips")).otherwise(0)
    return filled.select(
        "region",
        date_add(date_col, "offset").alias(date_col),
        trip_count.alias("trips"),
    )
