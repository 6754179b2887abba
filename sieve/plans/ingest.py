"""Load jobs: CSV exports and source databases into all-text staging tables.

Each source row is read by an executor, projected to text with its null
words made null, and written to staging in the same stage, with no shuffle;
rows never pass through the driver. Row counts are observed while writing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sieve.config import CSV_NULL_WORDS, DB_NULL_WORDS, DEFAULT_AS_OF, SOURCE_TABLES
from sieve.operators.logs import LogStore
from sieve.plans.runs import quality_run_outcome
from sieve.sources.csv import read_csv
from sieve.sources.sqlite import list_tables, read_db_table
from sieve.session import scratch_dir
from sieve.sources.staging import StagingArea
from sieve.sources.tables import read_table


def csv_ingest(
    spark: SparkSession, csv_path: str, staging: StagingArea, table: str, multi_line: bool | None = None
) -> DataFrame:
    """Stage a CSV export as ``table`` (CSV null words made null); returns the staged rows.

    ``multi_line`` None checks the file for quoted line breaks first (one extra
    pass); pass False for exports known to have none, to skip that pass.
    """
    staging.stage(read_csv(spark, csv_path, multi_line), table, CSV_NULL_WORDS)
    return staging.read(table)


def db_ingest_all(
    spark: SparkSession, db_path: str, staging: StagingArea, slices: int = 8
) -> DataFrame:
    """Stage every table of a database (not its views) under its own name.

    Returns (table_name, row_count) per staged table.
    """
    def load(table: str) -> tuple[str, int]:
        return table, staging.stage(read_db_table(spark, db_path, table, slices=slices), table, DB_NULL_WORDS)

    tables = list_tables(db_path)
    # Tables load independently: stage them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        counts = list(pool.map(load, tables))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_then_check(
    spark: SparkSession,
    csv_sources: Mapping[str, str],
    db_path: str,
    staging: StagingArea,
    store: LogStore,
    config: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    sender: Callable[[str], None] | None = None,
    multi_line: bool | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Stage all sources, then run the quality run on the fresh staging tables.

    Returns the run's rule results and the (table_name, row_count) of each load.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        from_db = pool.submit(db_ingest_all, spark, db_path, staging)
        counts = [
            (t, staging.stage(read_csv(spark, p, multi_line), t, CSV_NULL_WORDS)) for t, p in csv_sources.items()
        ]
        loaded = from_db.result()
    counts += [(r["table_name"], r["row_count"]) for r in loaded.collect()]  # one row per table
    report = spark.createDataFrame(counts, "table_name string, row_count bigint")
    staging.record_loads(report, as_of)
    # Checks start only now, after every load has committed.
    staged = staging.read_all([t for t in SOURCE_TABLES if t in staging.tables()])
    outcome = quality_run_outcome(spark, staged, config, store, as_of, run_id, sender)
    return outcome.rules.drop("error"), report


def stage_overwrite(spark: SparkSession, folder: str, staging_root: str | None = None) -> DataFrame:
    """Stage orders as ``stage_target``, then sellers twice under the same name.

    Reading ``stage_target`` afterwards gives exactly the sellers rows: each
    load replaces the previous schema and rows, and a reload adds nothing.
    """
    staging = StagingArea(spark, staging_root or scratch_dir(spark, "staging"))
    staging.stage(read_table(spark, folder, "shop_orders"), "stage_target", DB_NULL_WORDS)
    sellers = read_table(spark, folder, "sellers")
    staging.stage(sellers, "stage_target", DB_NULL_WORDS)
    staging.stage(sellers, "stage_target", DB_NULL_WORDS)
    return staging.read("stage_target")
