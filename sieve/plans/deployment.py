"""A whole deployment from one settings file: load, check, alert, dashboard.

Each step can be started alone. They share a state folder: staging tables
under ``staging``, the logs, the alert outbox, and the dashboard's results
under ``dashboard``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sieve.config import CSV_NULL_WORDS, DB_NULL_WORDS, DEFAULT_AS_OF, REGISTRY_SEED_CUTOFF
from sieve.operators.logs import COMPLETENESS_LOG, FRESHNESS_LOG
from sieve.operators.registry import current_registry
from sieve.plans.dashboard import dashboard_results, write_results
from sieve.plans.runs import open_store, quality_run_outcome
from sieve.plans.settings import Settings, load_settings
from sieve.sources.csv import read_csv
from sieve.sources.sqlite import list_tables, read_db_table
from sieve.sources.staging import StagingArea
from sieve.sources.tables import read_table

#: Dashboard results that are one number.
SINGLE_VALUES = ("tables_monitored", "freshness_pass_rate", "completeness_pass_rate", "total_rules", "high_severity_total")


def _staging(spark: SparkSession, state_dir: str) -> StagingArea:
    return StagingArea(spark, os.path.join(state_dir, "staging"))


def _sources(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Every source table that the settings need and a CSV export or database has."""
    databases: dict[str, str] = {}
    for path in reversed(settings.databases):
        databases |= dict.fromkeys(list_tables(path), path)
    found = {}
    for name in sorted({table.get("from", name) for name, table in settings.tables.items()}):
        if name in settings.csv_files:
            found[name] = read_csv(spark, settings.csv_files[name])
        elif name in databases:
            found[name] = read_db_table(spark, databases[name], name)
    return found


def load_sources(spark: SparkSession, settings_path: str, state_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stage every table of the settings file, each replacing its earlier load.

    Returns (table_name, row_count).
    """
    settings, staging = load_settings(spark, settings_path), _staging(spark, state_dir)

    def load(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        return name, staging.stage(df, name, CSV_NULL_WORDS if name in settings.csv_tables else DB_NULL_WORDS)

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(load, settings.views(_sources(spark, settings)).items()))
    report = spark.createDataFrame(counts, "table_name string, row_count bigint")
    staging.record_loads(report, as_of)
    return report


def check_staged(
    spark: SparkSession,
    folder: str,
    settings_path: str,
    state_dir: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    sender: Callable[[str], None] | None = None,
) -> DataFrame:
    """The quality run over the staged tables; rules and earlier logs come from ``folder``."""
    settings, staging = load_settings(spark, settings_path), _staging(spark, state_dir)
    staged = staging.read_all([t for t in settings.tables if t in staging.tables()])
    store = open_store(spark, folder, state_dir)
    config = read_table(spark, folder, "dq_rule_config")
    return quality_run_outcome(spark, staged, config, store, as_of, run_id, sender, settings=settings).rules


def refresh_tiles(spark: SparkSession, folder: str, state_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write all dashboard results from the logs as they stand; returns the single values as (tile, value).

    The value of ``outstanding_violations`` is its number of rows.
    """
    store = open_store(spark, folder, state_dir)
    registry = current_registry(read_table(spark, folder, "dq_rule_config"), REGISTRY_SEED_CUTOFF)
    results = dashboard_results(
        store.violations_view(), store.read(FRESHNESS_LOG), store.read(COMPLETENESS_LOG), registry, as_of
    )
    base = os.path.join(state_dir, "dashboard", f"refresh-{uuid.uuid4().hex[:12]}")
    written = {r["result_name"]: r for r in write_results(spark, results, base).collect()}
    tiles = [(name, spark.read.parquet(written[name]["path"]).first()[0]) for name in SINGLE_VALUES]
    tiles.append(("outstanding_violations", written["outstanding_violations"]["row_count"]))
    return spark.createDataFrame([(n, None if v is None else float(v)) for n, v in tiles], "tile string, value double")


def source_to_dashboard(
    spark: SparkSession,
    folder: str,
    settings_path: str,
    state_dir: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    sender: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load all sources, then check them and send the digest, then refresh the dashboard; returns its tiles."""
    load_sources(spark, settings_path, state_dir, as_of)
    check_staged(spark, folder, settings_path, state_dir, as_of, run_id, sender)
    return refresh_tiles(spark, folder, state_dir, as_of)
