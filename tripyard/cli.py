"""Command-line interface. Run ``python -m tripyard --help`` for usage."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard import plans
from tripyard.operators.cleaning import LOAD_CHUNK_SIZE
from tripyard.plans.ingest.bucket import ingest_bucket
from tripyard.plans.ingest.chunks import stage_chunk_files
from tripyard.plans.ingest.drop_folder import ingest_drop_folder
from tripyard.plans.ingest.run_log import alert_table
from tripyard.plans.warehouse.merge import merge_trips, merge_weekly_counts
from tripyard.plans.warehouse.reshaping import compact_warehouse
from tripyard.plans.warehouse.restoring import restore_from_export
from tripyard.session import build_session
from tripyard.sources.deliveries import NUMBERED, PLAIN, Layout
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming.following import LIVE_TABLES, follow
from tripyard.streaming.ingest import LandTrips, LoadWarehouse, MergeTrips

LAYOUTS = {"plain": PLAIN, "numbered": NUMBERED}
WATCHERS = {"load": LoadWarehouse, "merge": MergeTrips, "land": LandTrips}
MAX_DISPLAY_ROWS = 50


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``run_<job>`` functions in ``tripyard.plans``, keyed by job name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name.removeprefix("run_"): job
        for module in modules
        for name, job in vars(importlib.import_module(module.name)).items()
        if name.startswith("run_") and inspect.isfunction(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(find_jobs().items()):
            print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
    else:
        options.action(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripyard", description="Ingest and analyse vehicle trips."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run_parser = add_command("run", _run, "job", "data_dir")
    run_parser.add_argument(
        "parameters", nargs="*", metavar="name=value", help="the job's own parameters"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    ingest_parser = add_command("ingest", _ingest, "drop_dir", "warehouse")
    ingest_parser.add_argument("--chunk-size", type=int, default=LOAD_CHUNK_SIZE)
    watch_parser = add_command("watch", _watch, "drop_dir", "warehouse")
    watch_parser.add_argument(
        "--mode",
        choices=WATCHERS,
        default="load",
        help="load both tables like 'ingest', or quarantine bad records and merge or land trips",
    )
    follow_parser = add_command("follow", _follow, "data_dir", "warehouse")
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    for subparser in (watch_parser, follow_parser):
        subparser.add_argument(
            "--once", action="store_true", help="stop when no new file is left"
        )
    for subparser in (ingest_parser, watch_parser):
        subparser.add_argument("--layout", choices=LAYOUTS, default="plain")
        subparser.add_argument(
            "--repair",
            action="store_true",
            help="accept other ways to write times and points",
        )
    add_command("ingest-bucket", _ingest_bucket, "location", "warehouse")
    add_command("stage", _stage, "chunk_dir", "warehouse")
    merge_parser = add_command("merge", _merge, "warehouse")
    merge_parser.add_argument(
        "--null-safe", action="store_true", help="treat nulls in a key as equal"
    )
    add_command("restore", _restore, "export_dir", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("tidy", _tidy, "warehouse")
    add_command("sql", _sql, "warehouse", "statement")
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a warehouse or a folder of Parquet tables."""
    job = find_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"there is no job {options.job!r}; 'tripyard jobs' lists them")
    result_df = job(
        spark, options.data_dir, **_parse_parameters(job, options.parameters)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV files in DROP_DIR/consume, rejecting any file that has a bad record."""
    warehouse = Warehouse(spark, options.warehouse)
    layout = _layout(options)
    for tag in ingest_drop_folder(
        warehouse, options.drop_dir, layout, options.chunk_size
    ):
        alerts_df = (
            alert_table(warehouse)
            .loaded(tag)
            .rows.drop("attempts", "try_no", "duration_s")
        )
        alerts_df.orderBy("kind", "file_id").show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest_bucket(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV objects in LOCATION/consume as one batch, quarantining bad records."""
    added_df = ingest_bucket(Warehouse(spark, options.warehouse), options.location)
    print(f"{added_df.count()} trips added")


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files into the warehouse as they appear in DROP_DIR/consume."""
    job = WATCHERS[options.mode](Warehouse(spark, options.warehouse), _layout(options))
    job.watch(options.drop_dir, options.once)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a live table as Parquet files appear in the tables of DATA_DIR."""
    warehouse = Warehouse(spark, options.warehouse)
    result_df = follow(warehouse, options.data_dir, options.table, options.once)
    result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the staging tables from the cleaned Parquet chunks in CHUNK_DIR/consume."""
    staged_df = stage_chunk_files(
        Warehouse(spark, options.warehouse), options.chunk_dir
    )
    staged_df.groupBy("target").count().show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new rows from both staging tables to the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    added_trips = merge_trips(
        warehouse.trips, warehouse.staged_trips.read(), options.null_safe
    )
    added_counts = merge_weekly_counts(
        warehouse.weekly_counts, warehouse.staged_weekly_counts.read()
    )
    print(f"{added_trips.count} trips and {added_counts.count} weekly counts added")


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore the warehouse's trips from the export_trips_csv output in EXPORT_DIR."""
    trips_df = restore_from_export(
        Warehouse(spark, options.warehouse), options.export_dir
    )
    print(f"the warehouse has {trips_df.count()} trips")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the warehouse's trips, partitioned by month and deduplicated by trip key."""
    print(
        f"{compact_warehouse(Warehouse(spark, options.warehouse).trips).count()} trips kept"
    )


def _tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact every table's small files and list the superseded folders that can be deleted."""
    for table in Warehouse(spark, options.warehouse).tables().values():
        table.gather()
        for path in table.superseded():
            print(path)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the warehouse's tables, such as trips_ldw or ingest_audit, in Spark SQL."""
    Warehouse(spark, options.warehouse).register_views()
    spark.sql(options.statement).show(MAX_DISPLAY_ROWS, truncate=False)


def _layout(options: argparse.Namespace) -> Layout:
    layout = LAYOUTS[options.layout]
    return layout.with_repairs() if options.repair else layout


def _parse_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, int | float | str]:
    """Parse ``name=value`` pairs, converting each value according to the job's type hints."""
    valid_names = list(inspect.signature(job).parameters)[2:]
    hints = typing.get_type_hints(job)
    parameters = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in valid_names:
            raise SystemExit(f"unknown parameter {name!r}; the job takes {valid_names}")
        param_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        try:
            parameters[name] = param_type(value)
        except ValueError:
            expected = "a whole number" if param_type is int else "a number"
            raise SystemExit(f"{name} must be {expected}, not {value!r}") from None
    return parameters
