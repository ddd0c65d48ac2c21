"""Expressions for building and comparing grouping and join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, isnull, lit, pmod, xxhash64


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. At least one condition is required."""
    return reduce(and_, conditions)


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (isnull(name) for name in columns))


def key_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes null positions."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def isin_integers(name: str, values: Sequence[int]) -> Column:
    """Build an ``isin`` predicate for many integers with one JVM call instead of one per value."""
    if not values:
        return lit(False)
    return expr(f"`{name}` IN ({', '.join(f'{value:d}L' for value in values)})")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute ``dividend // divisor``. Exact for all 64-bit integers, unlike dividing doubles."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
