"""SQLite databases as a Spark data source, read in parallel slices.

A table is split into contiguous ``rowid`` ranges, one Spark partition each,
so a large table is read by many tasks at once. Every value arrives as text
(or null). The path names one database file or a folder of them; a table is
then the rows of all files that have it. Files must be on storage that every
executor can read. A free-form query has no split key and is read as one
partition, from one file.

Usage::

    register(spark)
    df = (spark.read.format("sqlite").option("path", db).option("table", "t")
          .option("where", "status = 'x'").option("numPartitions", 8).load())
"""

from __future__ import annotations

import glob
import os
import sqlite3
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from sieve.session import ship_package


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _files(path: str) -> list[str]:
    return sorted(glob.glob(os.path.join(glob.escape(path), "*.sqlite"))) if os.path.isdir(path) else [path]


def _tables_of(file: str) -> set[str]:
    with _connect(file) as conn:
        rows = conn.execute("SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite_%'").fetchall()
    return {r[0] for r in rows}


def list_tables(path: str) -> list[str]:
    """The database's tables (not views or internal tables), by name."""
    return sorted(set().union(*map(_tables_of, _files(path))))


def _files_with(path: str, table: str | None) -> list[str]:
    """The files to read ``table`` (or a free-form query, if None) from."""
    files = _files(path)
    if len(files) == 1:
        return files
    if table is None:
        raise ValueError(f"a free-form query needs one database file; {path} has {len(files)}")
    return [f for f in files if table in _tables_of(f)]


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.decode("utf-8")
    return str(value)


def _has_rowid(conn, table: str) -> bool:
    """False for a table made WITHOUT ROWID, which is read as one slice."""
    try:
        conn.execute(f"SELECT rowid FROM {_quote(table)} LIMIT 0")
    except sqlite3.OperationalError:
        return False
    return True


@dataclass
class RowidRange(InputPartition):
    """Rows of one file from ``low`` to ``high``; all of them if both are None."""

    file: str
    low: int | None
    high: int | None


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        # Spark hands options over case-insensitively; normalise the keys.
        options = {str(k).lower(): v for k, v in options.items()}
        self.path = options["path"]
        self.table = options.get("table")
        self.query = options.get("query")
        self.where = options.get("where")
        self.slices = max(1, int(options.get("numpartitions", 8)))
        self.columns = [f.name for f in schema.fields]

    def partitions(self):
        files = _files_with(self.path, self.table)
        if self.query is not None:
            return [RowidRange(files[0], None, None)]
        slices = -(-self.slices // max(1, len(files)))
        return [part for file in files for part in self._ranges(file, slices)] or [RowidRange("", 0, -1)]

    def _ranges(self, file: str, slices: int) -> list[RowidRange]:
        with _connect(file) as conn:
            if not _has_rowid(conn, self.table):
                return [RowidRange(file, None, None)]
            low, high = conn.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if low is None:
            return []
        step = max(1, -(-(high - low + 1) // slices))
        return [RowidRange(file, lo, min(lo + step - 1, high)) for lo in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        if not partition.file:
            return
        cols = ", ".join(_quote(c) for c in self.columns)
        if self.query is not None:
            sql, args = f"SELECT {cols} FROM ({self.query})", ()
        else:
            whole = partition.low is None
            sql = f"SELECT {cols} FROM {_quote(self.table)} WHERE {'true' if whole else 'rowid BETWEEN ? AND ?'}"
            if self.where:
                sql += f" AND ({self.where})"
            args = () if whole else (partition.low, partition.high)
        import pyarrow as pa

        with _connect(partition.file) as conn:
            cursor = conn.execute(sql, args)
            while True:
                batch = cursor.fetchmany(10_000)
                if not batch:
                    break
                # One Arrow batch per fetch: no per-row serialisation to the JVM.
                columns = list(zip(*batch))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_as_text(v) for v in col], type=pa.string()) for col in columns],
                    names=self.columns,
                )


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite")``: options path, table or query, where, numPartitions."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        file = _files_with(self.options["path"], self.options.get("table"))[0]
        source = self.options.get("query") or f"SELECT * FROM {_quote(self.options['table'])}"
        with _connect(file) as conn:
            cursor = conn.execute(f"SELECT * FROM ({source}) LIMIT 0")
            names = [d[0] for d in cursor.description]
        return StructType([StructField(n, StringType(), True) for n in names])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteReader(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(SQLiteDataSource)


def read_db_table(
    spark: SparkSession, path: str, table: str, where: str | None = None, slices: int = 8
) -> DataFrame:
    """A database table (optionally filtered by ``where``) as text, in ``slices`` partitions."""
    register(spark)
    reader = spark.read.format("sqlite").option("path", path).option("table", table)
    if where:
        reader = reader.option("where", where)
    return reader.option("numPartitions", slices).load()


def read_db_query(spark: SparkSession, path: str, query: str) -> DataFrame:
    """The result of a free-form query, as text, in one partition (it has no split key)."""
    register(spark)
    return spark.read.format("sqlite").option("path", path).option("query", query).load()
