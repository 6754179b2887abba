"""Intermediate tables in the shared folder.

A table that later steps read more than once is written as Parquet under
``spark.checkpoint.dir``: it outlives a lost executor, cuts the lineage, and
its size on disk lets Catalyst decide between a broadcast and a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sieve.session import scratch_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
