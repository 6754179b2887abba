"""Streaming monitors over an arriving table.

Progress lives in a checkpoint folder; a stopped query restarted on the same
folder continues exactly where it stopped, with no row lost or counted twice.

Rule counts are stored per file and rule: each micro-batch adds the counts of
its files, and a batch that is repeated after a failure adds the same ones
again, which are read once. A rule that is added or changed between restarts
is first counted on the files that were read without it.

The latest valid time is a one-row running aggregate in the state store. Each
micro-batch overwrites a small result table with the current value.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sieve.config import DEFAULT_AS_OF, FreshnessSpec
from sieve.operators.observability import judge_freshness
from sieve.operators.rules import Rule
from sieve.operators.typing import typed_view
from sieve.functions.times import parse_timestamp
from sieve.session import list_subdirs
from sieve.sources.tables import table_path


def _counts_per_file(df: DataFrame, table: str, predicates: list[str]) -> DataFrame:
    """(file, predicate, n) for rows ``df`` of the staged ``table`` that name their ``file``."""
    counts = [F.count_if(F.expr(p)).alias(f"c{i}") for i, p in enumerate(predicates)]
    items = [F.struct(F.lit(p).alias("predicate"), F.col(f"c{i}").alias("n")) for i, p in enumerate(predicates)]
    return typed_view(df, table).groupBy("file").agg(*counts).select("file", F.inline(F.array(*items)))


def _with_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("file"))


def count_rules(stream: DataFrame, read: DataFrame, table: str, rules: Iterable[Rule], state_dir: str) -> DataFrame:
    """Count ``rules`` on everything that has come to ``stream``; returns (rule_id, violation_count).

    ``read`` is the same table read as a whole. It serves rules that earlier
    runs with this ``state_dir`` did not count.
    """
    spark = read.sparkSession
    rules = [r for r in rules if r.predicate is not None and r.table_name == table]
    predicates = sorted({r.predicate for r in rules})
    counts = os.path.join(state_dir, "counts")
    if predicates:
        _count_missed(read, table, predicates, counts)

    def save(batch: DataFrame, batch_id: int) -> None:
        _counts_per_file(batch, table, predicates).write.mode("overwrite").parquet(os.path.join(counts, f"part=batch-{batch_id}"))

    query = (
        _with_file(stream).writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    wanted = spark.createDataFrame([(r.rule_id, r.predicate) for r in rules], "rule_id string, predicate string")
    found = _stored_counts(spark, counts).groupBy("predicate").agg(F.sum("n").alias("n"))
    return wanted.join(found, "predicate", "left").select("rule_id", F.coalesce("n", F.lit(0)).alias("violation_count"))


def _stored_counts(spark: SparkSession, counts: str) -> DataFrame:
    schema = "file string, predicate string, n long"
    if not list_subdirs(spark, counts):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(counts).dropDuplicates(["file", "predicate"])


def _count_missed(read: DataFrame, table: str, predicates: list[str], counts: str) -> None:
    """Count predicates on the files that were read before they were asked for."""
    stored = _stored_counts(read.sparkSession, counts)
    wanted = F.array(*[F.lit(p) for p in predicates])
    per_file = stored.groupBy("file").agg(F.array_except(wanted, F.collect_set("predicate")).alias("missed"))
    missed = per_file.where(F.size("missed") > 0).groupBy("missed").agg(F.collect_list("file").alias("files")).collect()
    for group in missed:
        rows = _with_file(read.where(F.col("_metadata.file_path").isin(group["files"])))
        part = f"part=added-{uuid.uuid4().hex}"
        _counts_per_file(rows, table, group["missed"]).write.parquet(os.path.join(counts, part))


def latest_time_stream(stream: DataFrame, table: str, column: str) -> DataFrame:
    """Running latest valid time of ``column`` over a stream of the staged ``table``."""
    typed = typed_view(stream, table)
    return typed.agg(F.max(parse_timestamp(F.col(column))).alias("last_updated"))


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def run_to_completion(aggregate: DataFrame, checkpoint: str, result: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(result))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_result(spark: SparkSession, result: str) -> DataFrame:
    """The totals written by the newest micro-batch."""
    batches = [int(n.split("=", 1)[1]) for n in list_subdirs(spark, result) if n.startswith("batch=")]
    if not batches:
        raise FileNotFoundError(f"no streaming result under {result}")
    return spark.read.parquet(os.path.join(result, f"batch={max(batches)}"))


def freshness_from_latest(latest: DataFrame, spec: FreshnessSpec, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Judge a streamed latest time like the batch freshness check."""
    frame = latest.select(
        F.lit(spec.table).alias("table_name"),
        F.lit(spec.column).alias("column_name"),
        F.col("last_updated").cast("timestamp_ntz").alias("last_updated"),
        F.lit(float(spec.sla_minutes)).alias("sla_minutes"),
        F.lit(spec.expected_start).cast("string").alias("expected_start"),
    )
    return judge_freshness(frame, as_of).select(
        "table_name", "column_name", "last_updated", "delay_minutes", "status"
    )


def _stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    # Files may be copied in with old times; without this, those a week older than the newest are skipped.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a stream, be it one Parquet file or a folder of them."""
    path = table_path(folder, table)
    reader = _stream_reader(spark, spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes folders and patterns only; this pattern matches the one path.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def source_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` read as a stream (new files are new rows)."""
    reader = _stream_reader(spark, schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
