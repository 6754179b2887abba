"""Measures kept per file, so that a run reads only what is new or changed.

Row counts, latest times, cast failures and predicate rules of a table add up
from those of its files. Each file's results are stored with its size and
modification time. A later run lists the files, takes over the results of
those that are as they were, and scans the others; a file that is gone or
replaced no longer counts. A measure that is new or reads differently than
before is computed on the old files too, and only that one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators.scan import LAST_UPDATED, Measure, MeasureValue, error_text, measure_tables
from sieve.session import checkpoint
from sieve.sources.staging import StagingArea

FILE = ["file_path", "file_modification_time", "file_size"]
SCHEMA = "file_path string, file_modification_time timestamp, file_size long, measured string, n long, ts timestamp_ntz"


def list_files(df: DataFrame) -> DataFrame:
    """Path, modification time and size of the files behind ``df``; their contents are not read."""
    paths = [unquote(path) for path in df.inputFiles()]
    return df.sparkSession.read.format("binaryFile").load(paths).select(*[F.col(f"_metadata.{c}") for c in FILE])


class FileResults:
    """The stored results under ``root``; ``measure`` can stand in for ``measure_tables``.

    ``reading`` says per table how its text is read (such as which columns are
    numbers). If that changes, all of the table's measures are new.
    """

    def __init__(self, spark: SparkSession, root: str, reading: Mapping[str, str] | None = None):
        self.spark = spark
        self.state = StagingArea(spark, root)
        self.reading = reading or {}

    def _name(self, m: Measure) -> str:
        parts = (m.kind, m.text or m.key, self.reading.get(m.table, ""))
        return hashlib.sha256("\0".join(parts).encode()).hexdigest()

    def measure(
        self, tables: dict[str, DataFrame], measures: list[Measure], alone: list[Measure] | None = None
    ) -> dict[tuple[str, str, str], MeasureValue]:
        """The values of all measures over the tables as they are now."""
        by_table: dict[str, list[Measure]] = {}
        for m in [*measures, *(alone or ())]:
            by_table.setdefault(m.table, []).append(m)
        results: dict[tuple[str, str, str], MeasureValue] = {}
        with ThreadPoolExecutor(max_workers=8) as pool:
            for found in pool.map(lambda table: self._table(table, tables[table], by_table[table]), by_table):
                results.update(found)
        return results

    def _table(self, table: str, df: DataFrame, measures: list[Measure]) -> dict[tuple[str, str, str], MeasureValue]:
        if not df.inputFiles():
            return measure_tables({table: df}, measures)
        names = {self._name(m): m for m in measures}
        files = checkpoint(list_files(df))
        stored = self.state.read(table) if table in self.state.tables() else self.spark.createDataFrame([], SCHEMA)
        current = stored.join(files, FILE, "left_semi")
        had = current.groupBy(*FILE).agg(F.collect_set("measured").alias("had"))
        wanted = F.array(*[F.lit(n) for n in sorted(names)])
        lacking = files.join(had, FILE, "left").select(
            *FILE, F.array_except(wanted, F.coalesce("had", F.array().cast("array<string>"))).alias("lacks")
        )
        # Only the names of files to be read come to the driver, by what is to be measured on them.
        to_read = lacking.where(F.size("lacks") > 0).groupBy("lacks").agg(F.collect_list("file_path").alias("paths")).collect()
        errors: dict[str, str] = {}
        for group in to_read:
            part = files.where(F.col("file_path").isin(group["paths"]))
            rows = df.where(F.col("_metadata.file_path").isin(group["paths"]))
            for fresh in self._scanned(rows, part, {n: names[n] for n in group["lacks"]}, errors):
                current = current.unionByName(fresh)
        if to_read or not stored.join(files, FILE, "left_anti").isEmpty():
            self.state.write(current, table)
            current = self.state.read(table)
        totals = current.groupBy("measured").agg(F.sum("n").alias("n"), F.max("ts").alias("ts"))
        found = {r["measured"]: r for r in totals.where(F.col("measured").isin(list(names))).collect()}
        value = lambda name, m: found[name]["ts" if m.kind == LAST_UPDATED else "n"]
        return {
            (m.table, m.kind, m.key): MeasureValue(None, errors[self._name(m)])
            if self._name(m) in errors
            else MeasureValue(value(self._name(m), m))
            for m in measures
        }

    def _scanned(
        self, rows: DataFrame, files: DataFrame, measures: dict[str, Measure], errors: dict[str, str]
    ) -> list[DataFrame]:
        """Results of ``measures`` on each of ``files``; halves them after a failure until the broken one stands alone."""
        columns = {name: f"m{i}" for i, name in enumerate(measures)}
        aggregates = [m.expr.alias(columns[name]) for name, m in measures.items()]
        per_file = rows.groupBy(*[F.col(f"_metadata.{c}").alias(c) for c in FILE]).agg(*aggregates)
        items = [
            F.struct(
                F.lit(name).alias("measured"),
                (F.lit(None) if m.is_time else F.coalesce(columns[name], F.lit(0))).cast("long").alias("n"),
                (F.col(columns[name]) if m.is_time else F.lit(None)).cast("timestamp_ntz").alias("ts"),
            )
            for name, m in measures.items()
        ]
        try:
            # A file without rows has results too, so it is not read again.
            return [checkpoint(files.join(per_file, FILE, "left").select(*FILE, F.inline(F.array(*items))))]
        except Exception as exc:
            if len(measures) == 1:
                errors[next(iter(measures))] = error_text(exc)
                return []
        halves = list(measures.items())
        middle = len(halves) // 2
        return [
            frame for half in (halves[:middle], halves[middle:]) for frame in self._scanned(rows, files, dict(half), errors)
        ]
