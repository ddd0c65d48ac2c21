"""Unoptimized reference implementations of the jobs in DuckDB SQL.

Each package keeps its queries in its ``sql`` folder. They document what a job returns, and the
tests compare the job's output against them. A query refers to the input tables by name and can
include a file from ``tripyard/functions/sql`` with ``$name``.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$([a-z_]+)")


def load_sql(package: str, name: str) -> str:
    """The statement ``name`` of a package, such as ``tripyard.plans.reports``."""
    query = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_sql("tripyard.functions", match[1]), query)
