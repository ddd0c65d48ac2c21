"""Skew-aware equi-joins that avoid sending all rows of a hot key to a single task."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tripyard.functions.keys import all_of, isin_integers, key_hash
from tripyard.sources.scratch import Stored

BROADCAST_SETTING = "spark.tripyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Fraction of rows sampled to detect hot keys. Affects only partitioning, not the join result.
_SAMPLE_FRACTION = 0.01
# A key is hot if its row count reaches this fraction of the average rows per task.
_HOT_KEY_LOAD_THRESHOLD = 1 / 4
# Salts hash to arbitrary tasks, so each must be a small fraction of a task for the load to balance.
_TARGET_LOAD_PER_SALT = 1 / 64
_MIN_ROWS_PER_SALT = 20
_STREAM_SALTS = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality and an optional extra condition ``also``.

    Supports inner, left outer, left semi and left anti joins.
    """
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    keys_match = all_of(col(key).eqNullSafe(col(f"_right_{key}")) for key in keys)
    joined = left.join(right, keys_match if also is None else keys_match & also, how)
    return joined.drop(*(f"_right_{key}" for key in keys))


def lookup_join(
    facts: DataFrame,
    lookup: Stored,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe broadcast join if ``lookup`` is small enough, otherwise a ``salted_join``."""
    if lookup.size <= broadcast_limit(facts.sparkSession):
        return null_safe_join(facts, broadcast(lookup.rows), keys, how, also)
    return salted_join(facts, lookup.rows, keys, how, also, census)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` on two large DataFrames, salting any hot keys in ``facts``.

    The number of salts for a hot key scales with its row count, and its ``lookup`` rows are
    replicated once per salt; other keys are joined as usual. Hot keys are detected in one pass over
    ``facts``, or over ``census``, an optional DataFrame with the same keys that is cheaper to scan.
    A stream cannot be sampled in advance, so all of its keys are treated as hot.
    """
    if facts.isStreaming:
        num_salts = lit(_STREAM_SALTS)
    elif hot_keys := _find_hot_keys(facts if census is None else census, keys):
        cases = (
            when(isin_integers("_hash", hashes), n) for n, hashes in hot_keys.items()
        )
        num_salts = coalesce(*cases, lit(1))
    else:
        return null_safe_join(facts, lookup, keys, how, also)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_hash", key_hash(keys))
            .withColumn("_salt", salt)
            .drop("_hash")
        )

    # Both hash inputs are stable across task retries. The partition id also spreads duplicate rows.
    hashable_cols = [
        name for name, dtype in facts.dtypes if not re.search(r"map<|variant", dtype)
    ]
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    salted = with_salt(facts, pmod(row_hash, num_salts).cast("int"))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how, also).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return the hashes of hot keys, grouped by the number of salts they need.

    Salt counts are rounded up to powers of two so that each row is checked against few lists.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    sampled = df.select(key_hash(keys).alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    repeated = sampled.rollup("hash").count().where(col("count") > 1)
    counts = dict(
        repeated.orderBy(desc("count")).take(
            round(num_tasks / _HOT_KEY_LOAD_THRESHOLD) + 1
        )
    )
    rows_per_task = counts.pop(None, 0) / num_tasks
    rows_per_salt = max(
        rows_per_task * _TARGET_LOAD_PER_SALT, _MIN_ROWS_PER_SALT * _SAMPLE_FRACTION
    )
    hot_keys = defaultdict(list)
    for hash_value, count in counts.items():
        if count >= rows_per_task * _HOT_KEY_LOAD_THRESHOLD:
            hot_keys[2 ** math.ceil(math.log2(count / rows_per_salt))].append(
                hash_value
            )
    return hot_keys
