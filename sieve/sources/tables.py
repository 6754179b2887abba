"""Reading a folder of tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sieve.session import path_exists


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str], required: bool = True
) -> dict[str, DataFrame]:
    """The named tables of ``folder``; absent ones are skipped unless ``required``."""
    names = [n for n in names if required or path_exists(spark, table_path(folder, n))]
    if len(names) <= 1:
        return {n: read_table(spark, folder, n) for n in names}
    # Opening a table reads its footer on the driver; overlap those waits.
    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        frames = list(pool.map(lambda n: read_table(spark, folder, n), names))
    return dict(zip(names, frames))
