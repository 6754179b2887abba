"""External databases over JDBC, read in parallel slices as text.

Spark splits a JDBC read into ``slices`` range queries on a numeric
partition column; the bounds only shape the slices (rows outside them land
in the first or last slice), so every row is read exactly once. Without a
partition column the read is a single query in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.operators.typing import stage_as_text


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of ``column``, computed by the database in one small query."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    return bounds[0], bounds[1]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    slices: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A database table as text columns; split on ``partition_column`` when given."""
    properties = dict(properties or {})
    if partition_column is None:
        return stage_as_text(spark.read.jdbc(url, table, properties=properties))
    low, high = column_bounds(spark, url, table, partition_column, properties)
    if low is None:
        return stage_as_text(spark.read.jdbc(url, table, properties=properties))
    df = spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(low), upperBound=int(high) + 1,
        numPartitions=max(1, slices), properties=properties,
    )
    return stage_as_text(df)


def stage_to_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace an external staging table with ``df`` as text columns.

    The writer recreates the table, so a reload replaces both its columns and
    its rows; executors write their partitions in parallel.
    """
    stage_as_text(df).write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
