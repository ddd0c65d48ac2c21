"""Fixtures for a local Spark session and the datasets used to check jobs against reference SQL."""

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.awkward import generate_edge_case_tables, to_arrow, write_tables
from tripyard.operators.joins import BROADCAST_SETTING
from tripyard.session import build_session, session_settings
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
JAVA_OPTIONS = (
    # The tables are tiny, so the optimising JIT compiler would cost more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages" if sys.platform == "linux" else "",
    # Without its native library, Hadoop starts a process for every local file that it creates.
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session with task retries, in a DST time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Europe/Prague",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    return build_session("local[4,2]", settings)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, {**NO_BROADCASTS, **no_coalescing}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided sample tables (about 7,000 trips)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward_large_dir(awkward_dir, as_if_large) -> str:
    return awkward_dir


@pytest.fixture(
    params=[
        "awkward",
        pytest.param("sample", marks=pytest.mark.thorough),
        pytest.param("awkward_large", marks=pytest.mark.thorough),
        pytest.param("empty", marks=pytest.mark.thorough),
    ]
)
def data_dir(request) -> str:
    """Parametrize a test over all data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a schema."""

    def create_df(rows: list, schema: StructType | str) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(to_arrow(rows, schema), schema)

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next load of the named table fail after writing its files but before committing."""

    def inject_failure(table_name: str) -> None:
        original_publish = Table._publish

        def failing_publish(table: Table, previous, commit) -> None:
            if table.path.endswith(f"/{table_name}") and commit.added:
                monkeypatch.setattr(Table, "_publish", original_publish)
                raise SimulatedJobKill(table_name)
            original_publish(table, previous, commit)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
