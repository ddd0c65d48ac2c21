"""Tests that deterministic jobs return the same results as their reference SQL queries."""

import inspect

import pytest

from tests.comparing import assert_matches_sql
from tripyard.plain_sql import load_sql
from tripyard.plans.ingest import backlog, chunks


def read_job_sql(job, name: str) -> str:
    return load_sql(inspect.getmodule(job).__package__, name)


def test_raw_table_contains_valid_records(spark, data_dir):
    raw_df = backlog.run_load_raw_table(spark, data_dir)
    sql = read_job_sql(backlog.run_load_raw_table, "raw_table_rows")
    assert_matches_sql(raw_df.drop("id"), data_dir, sql)
    assert raw_df.where("id > 0").select("id").distinct().count() == raw_df.count()


def test_stored_chunks_are_loaded_into_staging_tables(spark, data_dir):
    staged_df = chunks.run_chunks_to_staging(spark, data_dir)
    sql = read_job_sql(chunks.run_chunks_to_staging, "staged_chunks")
    assert_matches_sql(staged_df.drop("id"), data_dir, sql)
    assert (
        staged_df.select("target", "id").dropna().distinct().count()
        == staged_df.count()
    )
