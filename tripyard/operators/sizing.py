"""Scale task counts with data size to keep the amount of data per task bounded.

Sizes are in-memory bytes, as reported by ``Stored``. Spark itself uses compressed sizes and never
starts a shuffle with more partitions than the session is configured for.
"""

from pyspark.sql import DataFrame, SparkSession

TASK_SETTING = "spark.tripyard.taskBytes"
DEFAULT_TASK_BYTES = 128 << 20


def num_tasks_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks needed for ``size_bytes`` of data, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-size_bytes // _max_task_bytes(spark))
    )


def task_settings(spark: SparkSession, size_bytes: int) -> dict[str, str | int]:
    """Return Spark settings that set scan and shuffle parallelism to ``num_tasks_for_size``.

    The result is empty if the data fits in one task.
    """
    if size_bytes <= _max_task_bytes(spark):
        return {}
    num_tasks = num_tasks_for_size(spark, size_bytes)
    return {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def repartition_by_size(df: DataFrame, size_bytes: int, *keys: str) -> DataFrame:
    """Repartition into ``num_tasks_for_size`` partitions, unless the data fits in one task.

    ``keys`` must not be skewed. Unlike session settings, the partition count is part of the query
    plan, so it applies wherever the result is evaluated.
    """
    spark = df.sparkSession
    return (
        df
        if size_bytes <= _max_task_bytes(spark)
        else df.repartition(num_tasks_for_size(spark, size_bytes), *keys)
    )


def _max_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_SETTING, str(DEFAULT_TASK_BYTES)))
