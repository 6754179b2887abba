"""Scheduled runs: observability, rules, alerts and the whole hourly quality run.

A run has a time ``as_of`` and an id ``run_id``. Every log append is keyed
by the run id, so restarting a run that stopped part way (or running it
twice) leaves each log exactly as one uninterrupted run would: the restart
writes only the rows still missing, and rows already acknowledged are not
sent again.

Order inside a quality run: the fused check scan (freshness, completeness,
cast failures, predicate rules) and the query rules, then the freshness,
completeness and violation appends, then the alert digest. A FAIL or ERROR
never stops a later step.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF, REGISTRY_SEED_CUTOFF, SOURCE_TABLES, run_id_for
from sieve.functions.times import ts_literal
from sieve.operators import alerts
from sieve.operators.increments import FileResults
from sieve.operators.logs import (
    ACKS_LOG,
    CAST_FAILURES_LOG,
    COMPLETENESS_LOG,
    DIGEST_ROWS,
    FRESHNESS_LOG,
    OUTBOX,
    RULE_ERRORS_LOG,
    VIOLATIONS_LOG,
    LogStore,
    check_date_of,
)
from sieve.operators.registry import RegistryStore, current_registry, registry_path
from sieve.operators.rules import ERROR, FAIL, rules_from_registry
from sieve.plans.checks import COMPLETENESS_CHECK_SQL, FRESHNESS_CHECK_SQL, CheckOutcome, run_checks
from sieve.plans.settings import SHIPPED_SETTINGS, Settings, load_settings
from sieve.session import checkpoint, ensure_utc, scratch_dir
from sieve.sources.tables import read_table, read_tables

HISTORY_LOGS = (FRESHNESS_LOG, COMPLETENESS_LOG, VIOLATIONS_LOG)


class RunInterrupted(RuntimeError):
    """Raised on purpose after a named step, to exercise restarts."""


def open_store(
    spark: SparkSession, folder: str | None, state_dir: str | None, logs: Iterable[str] = (*HISTORY_LOGS, RULE_ERRORS_LOG)
) -> LogStore:
    """The state folder, with ``folder``'s log tables (where present) as read-only history.

    When ``folder`` is the state folder itself its logs are the store's own, not history.
    """
    root = state_dir or scratch_dir(spark, "state")
    same = folder is not None and folder.rstrip("/") == root.rstrip("/")
    history = read_tables(spark, folder, logs, required=False) if folder is not None and not same else {}
    return LogStore(spark, root, history)


def _stamp(df: DataFrame, run_id: str, as_of: str) -> DataFrame:
    return df.withColumn("run_id", F.lit(run_id)).withColumn(
        "check_date", F.lit(check_date_of(as_of)).cast("date")
    )


def violation_rows(outcome: CheckOutcome, spark: SparkSession, run_id: str, as_of: str) -> DataFrame:
    """The FAIL rules of a run as violation log rows, alert_sent false."""
    rows = [
        (r.rule.rule_id, r.rule.rule_name, r.rule.table_name, r.rule.as_written, r.rule.severity, r.violation_count)
        for r in outcome.rule_results.values()
        if r.status == FAIL
    ]
    frame = spark.createDataFrame(
        rows,
        "rule_id string, rule_name string, table_name string, rule_sql string, severity string, violation_count bigint",
    )
    return _stamp(frame, run_id, as_of).select(
        "run_id", "rule_id", "rule_name", "table_name", "rule_sql", "severity", "violation_count",
        ts_literal(as_of).alias("check_time"), F.lit(False).alias("alert_sent"), "check_date",
    )


def error_rows(outcome: CheckOutcome, spark: SparkSession, run_id: str, as_of: str) -> DataFrame:
    rows = [
        (r.rule.rule_id, r.rule.table_name, r.error)
        for r in outcome.rule_results.values()
        if r.status == ERROR
    ]
    frame = spark.createDataFrame(rows, "rule_id string, table_name string, error string")
    return _stamp(frame, run_id, as_of).withColumn("check_time", ts_literal(as_of))


def send_alerts(
    store: LogStore,
    as_of: str,
    sender: Callable[[str], None] | None = None,
    acked_at: str | None = None,
) -> DataFrame:
    """Digest every unsent high and critical violation, append it to the outbox,
    hand it to ``sender``, then acknowledge exactly the digested rows.

    A digest that an earlier run put in the outbox but did not get delivered
    and acknowledged is sent first, as it was. Returns the digests sent
    (alert_time, message, payload): mostly one, or none.
    """
    stamp = acked_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    unfinished = _fixed(store.open_digests())
    if not unfinished.isEmpty():
        _deliver(store, unfinished, sender, stamp)
    # Fix the pending set once; the digest and the acknowledgements both come from it.
    pending = checkpoint(alerts.pending_rows(store.violations_view()))
    built = _fixed(alerts.with_payload(alerts.digest_of(pending, as_of)))
    if not built.isEmpty():
        key = alerts.digest_id(pending)
        built = _fixed(built.withColumn("digest_id", F.lit(key)).withColumn("check_date", F.to_date("alert_time")))
        # Which rows it covers is on record before anyone can see the digest.
        store.append_frame(DIGEST_ROWS, alerts.digest_rows(pending, key, as_of))
        store.append(OUTBOX, built)
        _deliver(store, built, sender, stamp)
    columns = ["alert_time", "message", "payload"]
    return built.select(*columns) if unfinished.isEmpty() else unfinished.select(*columns).unionByName(built.select(*columns))


def _fixed(digests: DataFrame) -> DataFrame:
    """Digests held on the driver, so that every later step sees the same message."""
    return digests.sparkSession.createDataFrame(digests.collect(), digests.schema)


def _deliver(store: LogStore, digests: DataFrame, sender: Callable[[str], None] | None, stamp: str) -> None:
    alerts.deliver(digests, sender)
    store.append_frame(ACKS_LOG, alerts.acknowledgements(store.read(DIGEST_ROWS), digests, stamp))


def quality_run_outcome(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    config: DataFrame | None,
    store: LogStore,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    sender: Callable[[str], None] | None = None,
    stop_after: str | None = None,
    cutoff: str = REGISTRY_SEED_CUTOFF,
    registry: DataFrame | None = None,
    settings: Settings | None = None,
    file_results: FileResults | None = None,
) -> CheckOutcome:
    """One hourly run over staged tables ``raw``, with the shipped specs or those of ``settings``.

    The rules are ``registry`` (for example a stored registry version) when
    given, else the current registry derived from the rule history ``config``.
    """
    ensure_utc(spark)
    run_id = run_id or run_id_for(as_of)
    rules = rules_from_registry(registry if registry is not None else current_registry(config, cutoff))
    known = settings.checks() if settings else {}
    outcome = run_checks(spark, raw, rules, as_of=as_of, suspects=store.broken_rules(), file_results=file_results, **known)
    steps = [
        (FRESHNESS_LOG, lambda: _stamp(outcome.freshness, run_id, as_of)),
        (COMPLETENESS_LOG, lambda: _stamp(outcome.completeness, run_id, as_of)),
        (CAST_FAILURES_LOG, lambda: _stamp(outcome.cast_failures, run_id, as_of).withColumn("check_time", ts_literal(as_of))),
        (RULE_ERRORS_LOG, lambda: error_rows(outcome, spark, run_id, as_of)),
        (VIOLATIONS_LOG, lambda: violation_rows(outcome, spark, run_id, as_of)),
    ]
    if stop_after is None:
        # The logs are independent: append to all of them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            list(pool.map(lambda step: store.append(step[0], step[1]()), steps))
    else:
        for name, rows in steps:
            store.append(name, rows())
            if stop_after == name:
                raise RunInterrupted(name)
    send_alerts(store, as_of, sender, acked_at=as_of)
    if stop_after == OUTBOX:
        raise RunInterrupted(OUTBOX)
    return outcome


def quality_run(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    state_dir: str | None = None,
    sender: Callable[[str], None] | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """One hourly quality run over the tables of ``folder``; one row per current rule.

    With ``registry_dir`` the rules are the latest stored registry version
    there; otherwise they come from ``folder``'s rule history.
    """
    store = open_store(spark, folder, state_dir)
    raw = read_tables(spark, folder, SOURCE_TABLES)
    registry = RegistryStore(spark, registry_path(registry_dir)).read() if registry_dir else None
    config = None if registry is not None else read_table(spark, folder, "dq_rule_config")
    outcome = quality_run_outcome(spark, raw, config, store, as_of, run_id, sender, registry=registry)
    return outcome.rules.drop("error")


def configured_quality_run(
    spark: SparkSession,
    folder: str,
    settings_path: str = SHIPPED_SETTINGS,
    as_of: str = DEFAULT_AS_OF,
    state_dir: str | None = None,
) -> DataFrame:
    """A quality run over the tables, number columns and specs that a settings file names."""
    settings = load_settings(spark, settings_path)
    store = open_store(spark, folder, state_dir)
    config = read_table(spark, folder, "dq_rule_config")
    outcome = quality_run_outcome(spark, settings.read(spark, folder), config, store, as_of, settings=settings)
    return outcome.rules.drop("error")


def incremental_quality_run(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    registry: DataFrame,
    store: LogStore,
    settings: Settings,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    sender: Callable[[str], None] | None = None,
) -> CheckOutcome:
    """A quality run that scans only files new or changed since the last one with this ``store``.

    The results equal those of a full run. Query rules judge whole tables and
    are always run.
    """
    kept = FileResults(spark, os.path.join(store.root, "file_results"), settings.reading())
    return quality_run_outcome(
        spark, settings.views(sources), None, store, as_of, run_id, sender, registry=registry, settings=settings,
        file_results=kept,
    )


def quality_run_replay(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """Stop a run after its violation append, restart it with the same run id,
    and report how many rows each log holds for that run."""
    store = open_store(spark, folder, state_dir)
    run_id = run_id_for(as_of)
    raw = read_tables(spark, folder, SOURCE_TABLES)
    config = read_table(spark, folder, "dq_rule_config")
    try:
        quality_run_outcome(spark, raw, config, store, as_of, run_id, stop_after=VIOLATIONS_LOG)
    except RunInterrupted:
        pass
    quality_run_outcome(spark, raw, config, store, as_of, run_id)
    day = check_date_of(as_of)
    counts = [
        (name, store.rows_for_run(name, run_id, day).count()) for name in HISTORY_LOGS
    ]
    return spark.createDataFrame(counts, "log_name string, rows_for_run bigint")


def observe(spark: SparkSession, folder: str, as_of: str) -> CheckOutcome:
    """Freshness and completeness of the monitored tables of ``folder``."""
    tables = sorted({"customer_transactions", "shop_orders", "order_reviews"})
    return run_checks(
        spark, read_tables(spark, folder, tables), as_of=as_of, count_rows=False, count_cast_failures=False
    )


def observation_rows(outcome: CheckOutcome, run_id: str, as_of: str) -> dict[str, DataFrame]:
    """One run's rows for the freshness and the completeness log."""
    return {
        FRESHNESS_LOG: _stamp(outcome.freshness, run_id, as_of),
        COMPLETENESS_LOG: _stamp(outcome.completeness, run_id, as_of),
    }


def observability_run(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """Freshness and completeness checks for one run, appended to their logs."""
    store = open_store(spark, folder, state_dir, logs=(FRESHNESS_LOG, COMPLETENESS_LOG))
    outcome = observe(spark, folder, as_of)
    for name, rows in observation_rows(outcome, run_id_for(as_of), as_of).items():
        store.append(name, rows)
    fresh = outcome.freshness.select(
        F.lit("freshness").alias("check_kind"), "table_name", "status", F.col("delay_minutes").alias("measure")
    )
    complete = outcome.completeness.select(
        F.lit("completeness").alias("check_kind"), "table_name", "status",
        F.col("row_count").cast("double").alias("measure"),
    )
    return fresh.unionByName(complete)


def rule_run(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """Evaluate the current registry once; append and return this run's violation rows."""
    store = open_store(spark, folder, state_dir, logs=(VIOLATIONS_LOG, RULE_ERRORS_LOG))
    return _rule_run(spark, folder, store, as_of)


def _rule_run(spark: SparkSession, folder: str, store: LogStore, as_of: str) -> DataFrame:
    run_id = run_id_for(as_of)
    rules = rules_from_registry(current_registry(read_table(spark, folder, "dq_rule_config"), REGISTRY_SEED_CUTOFF))
    outcome = run_checks(
        spark, read_tables(spark, folder, SOURCE_TABLES), rules, as_of=as_of, freshness_specs=(),
        completeness_specs=(), count_rows=False, count_cast_failures=False, suspects=store.broken_rules(),
    )
    store.append(RULE_ERRORS_LOG, error_rows(outcome, spark, run_id, as_of))
    store.append(VIOLATIONS_LOG, violation_rows(outcome, spark, run_id, as_of))
    return store.rows_for_run(VIOLATIONS_LOG, run_id, check_date_of(as_of))


def violation_log_append(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """The violation log after appending one run's violated rules."""
    store = open_store(spark, folder, state_dir, logs=(VIOLATIONS_LOG, RULE_ERRORS_LOG))
    _rule_run(spark, folder, store, as_of)
    return store.read(VIOLATIONS_LOG)


def rule_error_log(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """The rule error log after appending one run's rules that cannot be evaluated."""
    store = open_store(spark, folder, state_dir, logs=(RULE_ERRORS_LOG,))
    _rule_run(spark, folder, store, as_of)
    return store.read(RULE_ERRORS_LOG).select("run_id", "rule_id", "table_name", "error")


def freshness_log_append(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """The freshness log after appending one run's three freshness results."""
    store = open_store(spark, folder, state_dir, logs=(FRESHNESS_LOG,))
    tables = sorted({"customer_transactions", "shop_orders", "order_reviews"})
    outcome = run_checks(
        spark, read_tables(spark, folder, tables), as_of=as_of, completeness_specs=(),
        count_rows=False, count_cast_failures=False,
    )
    store.append(FRESHNESS_LOG, _stamp(outcome.freshness, run_id_for(as_of), as_of))
    return store.read(FRESHNESS_LOG)


def completeness_log_append(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """The completeness log after appending one run's completeness results."""
    store = open_store(spark, folder, state_dir, logs=(COMPLETENESS_LOG,))
    tables = sorted({"customer_transactions", "shop_orders"})
    outcome = run_checks(
        spark, read_tables(spark, folder, tables), as_of=as_of, freshness_specs=(),
        count_rows=False, count_cast_failures=False,
    )
    store.append(COMPLETENESS_LOG, _stamp(outcome.completeness, run_id_for(as_of), as_of))
    return store.read(COMPLETENESS_LOG)


# Expected results as SQL (DuckDB) for the run jobs at the default run time.
_RUN = "'run-2025-01-01 00:00:00'"

FRESHNESS_LOG_APPEND_SQL = f"""
SELECT run_id, table_name, column_name, last_updated, check_time, status, delay_minutes, check_date
FROM dq_freshness_log
UNION ALL
SELECT {_RUN}, n.table_name, n.column_name, n.last_updated, n.check_time, n.status, n.delay_minutes,
    DATE '2025-01-01'
FROM ({FRESHNESS_CHECK_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM dq_freshness_log l WHERE l.run_id = {_RUN}
    AND l.table_name = n.table_name AND l.column_name = n.column_name)
"""

COMPLETENESS_LOG_APPEND_SQL = f"""
SELECT run_id, table_name, row_count, expected_min_rows, check_time, status, check_date
FROM dq_completeness_log
UNION ALL
SELECT {_RUN}, n.table_name, n.row_count, n.expected_min_rows, n.check_time, n.status, DATE '2025-01-01'
FROM ({COMPLETENESS_CHECK_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM dq_completeness_log l WHERE l.run_id = {_RUN} AND l.table_name = n.table_name)
"""

OBSERVABILITY_RUN_SQL = f"""
SELECT 'freshness' AS check_kind, table_name, status, delay_minutes AS measure FROM ({FRESHNESS_CHECK_SQL})
UNION ALL
SELECT 'completeness', table_name, status, CAST(row_count AS DOUBLE) FROM ({COMPLETENESS_CHECK_SQL})
"""
