"""Minimal smoke test that verifies a cluster accepts and runs jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def with_square(numbers: DataFrame) -> DataFrame:
    """Add ``squared``, the square of the integer ``number`` column, as a bigint so 32-bit inputs cannot overflow."""
    number = col("number").cast("bigint")
    return numbers.withColumn("squared", number * number)


def squares(spark: SparkSession, size: int = 100) -> DataFrame:
    """Generate the integers in ``range(size)`` and their squares to check that Spark is reachable and working."""
    return with_square(spark.range(size).toDF("number"))
