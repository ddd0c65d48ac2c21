"""Small DataFrames built from driver-side values, such as log entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small or empty DataFrame. Unlike ``createDataFrame``, starts no Python workers."""
    if not rows:
        return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)
    structs = [struct(*map(lit, row)).cast(schema.toNullable()) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
