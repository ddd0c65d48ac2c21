"""Streaming aggregations over raw trip records. Records without a valid timestamp are skipped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct

from tripyard.functions.clock import HOUR, epoch_micros, period_index, week_start
from tripyard.functions.points import is_well_formed_point, split_point
from tripyard.operators.boxes import BoxGrid
from tripyard.operators.cleaning import filter_valid_datetimes
from tripyard.operators.counting import count_by_monday
from tripyard.operators.merging import prefilter_by_month, find_new_rows
from tripyard.schemas import DATE, LABELS, LONG, STRING, TIMESTAMP_NTZ, schema
from tripyard.sources.scratch import materialize
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming.job import StreamJob, SummaryJob

_SEEN_TRIPS_SCHEMA = schema(
    region=STRING, origin_coord=STRING, destination_coord=STRING, datetime=TIMESTAMP_NTZ
)


class WeeklyTrips(StreamJob):
    """Counts distinct trips per region and week, deduplicating against a table partitioned by month."""

    name = "live_weekly_trips"
    columns = schema(region=STRING, week_start=DATE, trips=LONG)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Select the region and trip key of records with a non-null region and a valid timestamp."""
        return filter_valid_datetimes(stream.where(isnotnull("region"))).select(
            *_SEEN_TRIPS_SCHEMA.names
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Append new trips to the deduplication table and add only those to the weekly counts."""
        seen_table = self.warehouse.table(
            f"{self.name}_seen", _SEEN_TRIPS_SCHEMA, monthly=True
        )
        trips = materialize(batch.distinct())
        existing_trips = prefilter_by_month(seen_table, trips, trips.columns)
        new_trips = seen_table.append(
            find_new_rows(trips, existing_trips, trips.columns, null_safe=True), tag
        ).rows
        counts = self.table.read().unionByName(count_by_monday(new_trips))
        totals = counts.groupBy("region", "week_start").agg(
            F.sum("trips").alias("trips")
        )
        self.table.replace(totals, tag)


class LatestSource(SummaryJob):
    """Tracks each region's record count and the timestamp and datasource of its latest trip."""

    name = "live_latest_source"
    columns = schema(region=STRING, datasource=STRING, latest=TIMESTAMP_NTZ, qty=LONG)
    key = ("region",)
    has_small_state = True

    def transform(self, stream: DataFrame) -> DataFrame:
        """Count records per region and pick the latest, breaking ties by datasource (ascending, nulls last)."""
        sort_keys = -epoch_micros("datetime"), isnull("datasource"), "datasource"
        latest_record = F.min(struct(*sort_keys, "datetime"))
        return (
            filter_valid_datetimes(stream.where(isnotnull("region")))
            .groupBy("region")
            .agg(
                latest_record["datasource"].alias("datasource"),
                latest_record["datetime"].alias("latest"),
                count("*").alias("qty"),
            )
        )


class BoxCounts(SummaryJob):
    """Counts weekly departures and arrivals per bounding box."""

    name = "live_box_counts"
    columns = schema(area_id=LONG, week_start=DATE, departures=LONG, arrivals=LONG)
    key = ("area_id", "week_start")

    def __init__(self, warehouse: Warehouse, boxes: DataFrame):
        super().__init__(warehouse)
        self._grid = BoxGrid(boxes, "area_id")
        self.has_small_state = self._grid.is_small

    def transform(self, stream: DataFrame) -> DataFrame:
        """Spatially join origins and destinations to the bounding boxes and count them separately."""
        trips = filter_valid_datetimes(stream).withColumn(
            "week_start", week_start("datetime")
        )
        endpoints = trips.unpivot(
            "week_start", ["origin_coord", "destination_coord"], "side", "point"
        )
        lon, lat = split_point(col("point"))
        points = endpoints.where(is_well_formed_point(col("point"))).select(
            "week_start",
            (col("side") == "origin_coord").alias("departs"),
            lon.try_cast("double").alias("point_lon"),
            lat.try_cast("double").alias("point_lat"),
        )
        is_departure = col("departs")
        return (
            self._grid.join(points, "point")
            .groupBy(*self.key)
            .agg(
                count_if(is_departure).alias("departures"),
                count_if(~is_departure).alias("arrivals"),
            )
        )


class SourceSessions(StreamJob):
    """Sessionizes records by region and datasource.

    An inactivity gap of ``gap_hours`` or more ends a session, and a late record can merge two sessions.
    """

    name = "live_source_spells"
    columns = schema(
        region=STRING,
        datasource=STRING,
        first_trip=TIMESTAMP_NTZ,
        last_trip=TIMESTAMP_NTZ,
        records=LONG,
    )

    def __init__(self, warehouse: Warehouse, gap_hours: int = 6):
        super().__init__(warehouse)
        self._gap = gap_hours * HOUR

    def transform(self, stream: DataFrame) -> DataFrame:
        """Select the label columns and timestamp, dropping records with a null label or invalid timestamp."""
        return filter_valid_datetimes(stream.dropna(subset=list(LABELS))).select(
            *LABELS, "datetime"
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Merge the batch into the stored sessions.

        Records in the same gap-sized time bucket share a session, so they are pre-aggregated. The window
        then processes a few rows per day, region and datasource, whereas a session window would process
        every record.
        """
        partial_sessions = batch.groupBy(
            *LABELS, period_index("datetime", self._gap)
        ).agg(
            F.min("datetime").alias("first_trip"),
            F.max("datetime").alias("last_trip"),
            count("*").alias("records"),
        )
        source_window = Window.partitionBy(*LABELS).orderBy("first_trip")
        preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_micros = epoch_micros("first_trip") - F.max(epoch_micros("last_trip")).over(
            preceding_window
        )
        sessions = (
            self.table.read()
            .unionByName(partial_sessions.select(*self.columns.names))
            .withColumn("follows_pause", gap_micros >= self._gap)
            .withColumn("spell", count_if("follows_pause").over(source_window))
            .groupBy(*LABELS, "spell")
            .agg(
                F.min("first_trip").alias("first_trip"),
                F.max("last_trip").alias("last_trip"),
                F.sum("records").alias("records"),
            )
        )
        self.table.replace(sessions, tag)
