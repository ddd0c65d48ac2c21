"""Registry of live tables, mapping each name to a factory for its streaming job and input stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripyard.sources.inputs import read_input, stream_input
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming.job import StreamJob
from tripyard.streaming.monitoring import OverdueFiles, StatusAlerts, build_file_events
from tripyard.streaming.summaries import (
    BoxCounts,
    LatestSource,
    SourceSessions,
    WeeklyTrips,
)

StreamJobFactory = Callable[[Warehouse, str], tuple[StreamJob, DataFrame]]


def _make_job_factory(
    job_class: Callable[..., StreamJob], stream_name: str, *static_names: str
) -> StreamJobFactory:
    def build_job(warehouse: Warehouse, data_dir: str) -> tuple[StreamJob, DataFrame]:
        static_dfs = (
            read_input(warehouse.spark, data_dir, name) for name in static_names
        )
        return job_class(warehouse, *static_dfs), stream_input(
            warehouse.spark, data_dir, stream_name
        )

    return build_job


def _build_overdue_files_job(
    warehouse: Warehouse, data_dir: str
) -> tuple[StreamJob, DataFrame]:
    files = stream_input(warehouse.spark, data_dir, "drop_files")
    attempts = stream_input(warehouse.spark, data_dir, "ingest_attempts")
    return OverdueFiles(warehouse), build_file_events(files, attempts)


LIVE_TABLES: dict[str, StreamJobFactory] = {
    WeeklyTrips.name: _make_job_factory(WeeklyTrips, "raw_trips"),
    LatestSource.name: _make_job_factory(LatestSource, "raw_trips"),
    BoxCounts.name: _make_job_factory(BoxCounts, "raw_trips", "area_boxes"),
    SourceSessions.name: _make_job_factory(SourceSessions, "raw_trips"),
    StatusAlerts.name: _make_job_factory(StatusAlerts, "ingest_attempts", "drop_files"),
    OverdueFiles.name: _build_overdue_files_job,
}


def follow(
    warehouse: Warehouse, data_dir: str, table_name: str, once: bool = False
) -> DataFrame:
    """Incrementally update one of the ``LIVE_TABLES`` as input files arrive under ``data_dir``.

    Runs until stopped or, with ``once``, until all available input is processed. Returns the table.
    """
    job, stream = LIVE_TABLES[table_name](warehouse, data_dir)
    job.start(stream, once).awaitTermination()
    return job.table.read()
