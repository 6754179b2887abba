"""Streaming jobs over a folder where the transaction table arrives as Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sieve.config import DEFAULT_AS_OF, FRESHNESS_SPECS, REGISTRY_SEED_CUTOFF
from sieve.operators.registry import current_registry
from sieve.operators.rules import rules_from_registry
from sieve.session import ensure_utc, scratch_dir
from sieve.sources.tables import read_table
from sieve.streaming.monitors import (
    freshness_from_latest,
    count_rules,
    latest_result,
    latest_time_stream,
    run_to_completion,
    source_stream,
    table_stream,
)

TABLE = "customer_transactions"


def _arriving(
    spark: SparkSession, folder: str, table: str, file_glob: str | None, files_per_batch: int | None
) -> tuple[DataFrame, DataFrame]:
    """The table as a stream, and as it is now."""
    if file_glob is None:
        return table_stream(spark, folder, table, files_per_batch), read_table(spark, folder, table)
    whole = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
    return source_stream(spark, folder, whole.schema, file_glob, files_per_batch), whole


def transaction_rule_counts(
    spark: SparkSession,
    folder: str,
    rules_folder: str | None = None,
    state_dir: str | None = None,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    table: str = TABLE,
) -> DataFrame:
    """Run (or resume) the streaming rule counts and return (rule_id, violation_count).

    ``folder`` holds ``table`` as ``<table>.parquet``, a file or a folder that
    receives files, or receives its files matching ``file_glob``; the rule registry is read from
    ``rules_folder`` (default: ``folder``). Resuming with the same
    ``state_dir`` continues from the last committed micro-batch, also after
    rules were added or changed.
    """
    ensure_utc(spark)
    state_dir = state_dir or scratch_dir(spark, "stream-rules")
    config = read_table(spark, rules_folder or folder, "dq_rule_config")
    rules = rules_from_registry(current_registry(config, REGISTRY_SEED_CUTOFF))
    stream, whole = _arriving(spark, folder, table, file_glob, files_per_batch)
    return count_rules(stream, whole, table, rules, state_dir)


def streaming_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the transaction table's predicate rules, kept by a stream."""
    return transaction_rule_counts(spark, folder)


def transaction_freshness(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    state_dir: str | None = None,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    table: str = TABLE,
) -> DataFrame:
    """Run (or resume) the streaming latest-time monitor of ``table`` and judge its freshness."""
    ensure_utc(spark)
    state_dir = state_dir or scratch_dir(spark, "stream-fresh")
    spec = next(s for s in FRESHNESS_SPECS if s.table == table)
    stream, _ = _arriving(spark, folder, table, file_glob, files_per_batch)
    result = os.path.join(state_dir, "result")
    run_to_completion(
        latest_time_stream(stream, table, spec.column), os.path.join(state_dir, "checkpoint"), result
    )
    return freshness_from_latest(latest_result(spark, result), spec, as_of)


def streaming_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid transaction time and its freshness, kept by a stream."""
    return transaction_freshness(spark, folder)
