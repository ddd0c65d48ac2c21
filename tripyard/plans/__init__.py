"""Batch jobs.

Each job is a function that takes DataFrames or a ``Warehouse``. A matching entry point,
``run_<job>(spark, data_dir)``, runs it on the Parquet tables in a data directory. Entry points that
write data take an optional ``output_dir`` and never modify their input.
"""
