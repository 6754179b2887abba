"""Staging tables: each load replaces the previous one, atomically, without deleting it.

A load of table ``t`` is written to a new folder ``<root>/t/load=<n>``. Spark
writes a ``_SUCCESS`` marker when the write commits; readers take the newest
committed load. A reload therefore replaces schema and rows at once, a load
that fails half way is never read, and older loads stay for a retention
policy to remove.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sieve.operators.typing import null_normalize, stage_as_text
from sieve.session import list_subdirs, path_exists


class StagingArea:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _loads(self, table: str) -> list[int]:
        names = list_subdirs(self.spark, os.path.join(self.root, table))
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("load="))

    def _committed(self, table: str) -> list[int]:
        base = os.path.join(self.root, table)
        return [n for n in self._loads(table) if path_exists(self.spark, os.path.join(base, f"load={n}", "_SUCCESS"))]

    def stage(self, df: DataFrame, table: str, null_words=("",)) -> int:
        """Write ``df`` as the new load of ``table``: all text, null words made null.

        Returns the number of rows staged, counted while writing.
        """
        return self.write(null_normalize(stage_as_text(df), null_words), table)

    def write(self, df: DataFrame, table: str) -> int:
        """Write ``df`` unchanged as the new load of ``table``; returns the number of rows."""
        loads = self._loads(table)
        target = os.path.join(self.root, table, f"load={(loads[-1] + 1) if loads else 1}")
        rows = Observation(f"stage_{table}_{uuid.uuid4().hex[:8]}")
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        return int(rows.get["rows"])

    def record_loads(self, counts: DataFrame, loaded_at: str) -> None:
        """Append (table_name, row_count, loaded_at) rows to the load report ``_loads``."""
        (
            counts.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))
            .coalesce(1)
            .write.mode("append")
            .parquet(os.path.join(self.root, "_loads"))
        )

    def tables(self) -> list[str]:
        return sorted(
            t for t in list_subdirs(self.spark, self.root) if not t.startswith("_") and self._committed(t)
        )

    def read(self, table: str) -> DataFrame:
        committed = self._committed(table)
        if not committed:
            raise FileNotFoundError(f"table {table} was never staged under {self.root}")
        return self.spark.read.parquet(os.path.join(self.root, table, f"load={committed[-1]}"))

    def read_all(self, tables) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in tables}
