"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tripyard.sources.inputs import INPUT_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows, comparing floats last because their final digits may differ between engines."""

    def sort_key(row: tuple):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    sql_schema = query_rows(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, _SPARK_TYPES[sql_type]) for name, sql_type, *_ in sql_schema
    ]
    actual = collect_sorted_rows(df)
    expected = sort_rows(query_rows(data_dir, sql))
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_load_matches_sql(
    df: DataFrame, data_dir: str, sql: str, existing_table: str
) -> None:
    """Assert that ids are unique and non-null, and that the rows match the query result.

    Newly assigned ids (above the existing maximum) are replaced with null before comparing.
    """
    ids = [row.id for row in df.select("id").collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    [(max_existing_id,)] = query_rows(
        data_dir, f"SELECT greatest(max(id), 0) FROM {existing_table}"
    )
    existing_id = when(col("id") <= max_existing_id, col("id"))
    assert_matches_sql(df.withColumn("id", existing_id), data_dir, sql)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    rows = df.selectExpr("spark_partition_id()", "*").collect()
    return max(Counter(row[0] for row in rows).values())
