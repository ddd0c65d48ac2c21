"""Assign surrogate keys to a large table without shuffling it.

A value's key is its hash with the sign bit set, so it can be computed from the row alone. With
billions of values, a few hash collisions are expected. On a collision, the later value gets a
generated positive id, and only those values need a lookup join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    row_number,
    when,
)

from tripyard.functions.keys import key_hash
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import Stored, measure
from tripyard.sources.table import Table

_SIGN_BIT = -(1 << 63)


def extend_lookup(table: Table, values_df: DataFrame) -> Stored:
    """Append each new value in ``values_df`` with a unique ``id`` and return the full lookup table.

    Comparisons are null-safe, and all-null rows are ignored.
    """
    value_cols = values_df.columns
    combined_df = values_df.dropna(how="all").unionByName(
        table.read(), allowMissingColumns=True
    )
    hash_window = Window.partitionBy("hashed").orderBy(
        asc_nulls_last("id"), *value_cols
    )
    table.append(
        combined_df.groupBy(*value_cols)
        .agg(F.min("id").alias("id"))
        .withColumn("hashed", _hashed_key(value_cols))
        .withColumn("is_first", row_number().over(hash_window) == 1)
        .where(isnull("id"))
        .withColumn("id", when(col("is_first"), col("hashed")))
    )
    return measure(table.read())


def with_surrogate_key(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add the surrogate key column ``key`` from ``lookup_df`` to ``rows``.

    ``rows`` must have the lookup's other columns, and the lookup must contain all their values.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    collisions = measure(lookup_df.where(col(key) > 0))
    hashed = when(coalesce(*value_cols).isNotNull(), _hashed_key(value_cols))
    if not collisions.count:
        return rows.withColumn(key, hashed)
    return lookup_join(rows, collisions, value_cols, "left").withColumn(
        key, coalesce(key, hashed)
    )


def _hashed_key(value_cols: Sequence[str]) -> Column:
    return key_hash(value_cols).bitwiseOR(_SIGN_BIT)
