"""Reports on how checks went over time: incidents, broken rules and cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF
from sieve.operators.logs import CAST_FAILURES_LOG, COMPLETENESS_LOG, FRESHNESS_LOG, RULE_ERRORS_LOG
from sieve.operators.reports import lookback_filter
from sieve.plans import duck
from sieve.plans.rules import registry_rules
from sieve.sources.tables import read_table

OBJECT = ["check_kind", "table_name", "column_name"]


def incidents(freshness_log: DataFrame, completeness_log: DataFrame) -> DataFrame:
    """Every unbroken series of failed checks per monitored column or table.

    Rows of one object with the same check time are one check. The window
    holds one small row per check, after the rows of a check were combined.
    """
    delay = F.when(~F.isnan("delay_minutes"), F.col("delay_minutes"))
    fresh = freshness_log.select(
        F.lit("freshness").alias("check_kind"), "table_name", "column_name", "check_time", "status", delay.alias("bad")
    )
    complete = completeness_log.select(
        F.lit("completeness").alias("check_kind"), "table_name", F.lit(None).cast("string").alias("column_name"),
        "check_time", "status", (F.col("expected_min_rows") - F.col("row_count")).cast("double").alias("bad"),
    )
    failed = F.col("status") == "FAIL"
    checks = fresh.unionByName(complete).groupBy(*OBJECT, "check_time").agg(
        F.max(failed).alias("failed"), F.max(F.when(failed, F.col("bad"))).alias("worst")
    )
    in_order = Window.partitionBy(*OBJECT).orderBy("check_time")
    series = checks.select(
        "*",
        F.count_if(~F.col("failed")).over(in_order).alias("series"),
        F.lead("check_time").over(in_order).alias("next_check"),
    )
    return (
        series.where("failed")
        .groupBy(*OBJECT, "series")
        .agg(
            F.min("check_time").alias("started_at"),
            F.max("check_time").alias("last_failed_at"),
            F.max_by("next_check", "check_time").alias("ended_at"),
            F.count(F.lit(1)).alias("failed_checks"),
            F.max("worst").alias("worst"),
        )
        .drop("series")
    )


def sla_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of failed freshness and completeness checks, with start, end, length and worst value."""
    return incidents(read_table(spark, folder, FRESHNESS_LOG), read_table(spark, folder, COMPLETENESS_LOG))


def broken_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that could not be evaluated: since when, how often, and whether they still fail."""
    errors = read_table(spark, folder, RULE_ERRORS_LOG)
    newest = errors.agg(F.max("run_id").alias("newest_run"))
    # Equal run ids of a rule: the smallest error, then the smallest table name.
    per_run = errors.groupBy("rule_id", "run_id").agg(F.min(F.struct("error", "table_name")).alias("what"))
    per_rule = per_run.groupBy("rule_id").agg(
        F.max_by("what", "run_id").alias("what"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs_in_error"),
    )
    registry = registry_rules(spark, folder).select("rule_id", "rule_name", "severity")
    return (
        per_rule.join(registry, "rule_id", "left")
        .join(F.broadcast(newest))  # one row
        .select(
            "rule_id", "rule_name", "severity", "what.table_name", "what.error", "first_run", "last_run",
            "runs_in_error", (F.col("last_run") == F.col("newest_run")).alias("still_broken"),
        )
        .orderBy(F.desc("still_broken"), F.desc("runs_in_error"), "rule_id")
    )


def cast_failure_trend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Values that are not numbers, per run and numeric column; a retried run counts with its last result."""
    recent = lookback_filter(read_table(spark, folder, CAST_FAILURES_LOG), as_of, days)
    return (
        recent.groupBy("run_id", "table_name", "column_name")
        .agg(F.max(F.struct("check_time", "bad_count")).alias("last"))
        .select("run_id", "last.check_time", "table_name", "column_name", "last.bad_count")
        .orderBy("check_time", "run_id", "table_name", "column_name")
    )


# Expected results as SQL (DuckDB).
SLA_INCIDENTS_SQL = """
WITH rows AS (
    SELECT 'freshness' AS check_kind, table_name, column_name, check_time, status,
        CASE WHEN NOT isnan(delay_minutes) THEN delay_minutes END AS bad FROM dq_freshness_log
    UNION ALL
    SELECT 'completeness', table_name, NULL, check_time, status, CAST(expected_min_rows - row_count AS DOUBLE)
    FROM dq_completeness_log
), checks AS (
    SELECT check_kind, table_name, column_name, check_time, bool_or(status = 'FAIL') AS failed,
        max(bad) FILTER (status = 'FAIL') AS worst
    FROM rows GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER every_check - row_number() OVER alike AS series, lead(check_time) OVER every_check AS next
    FROM checks
    WINDOW every_check AS (PARTITION BY check_kind, table_name, column_name ORDER BY check_time),
        alike AS (PARTITION BY check_kind, table_name, column_name, failed ORDER BY check_time)
)
SELECT check_kind, table_name, column_name, min(check_time) AS started_at, max(check_time) AS last_failed_at,
    CASE WHEN count(next) = count(*) THEN max(next) END AS ended_at, count(*) AS failed_checks, max(worst) AS worst
FROM numbered WHERE failed GROUP BY check_kind, table_name, column_name, series
"""

BROKEN_RULES_SQL = f"""
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY run_id DESC, error, table_name) AS nth FROM dq_rule_errors
), spans AS (
    SELECT rule_id, min(run_id) AS first_run, max(run_id) AS last_run, count(DISTINCT run_id) AS runs_in_error
    FROM dq_rule_errors GROUP BY rule_id
)
SELECT s.rule_id, r.rule_name, r.severity, l.table_name, l.error, first_run, last_run, runs_in_error,
    last_run = (SELECT max(run_id) FROM dq_rule_errors) AS still_broken
FROM spans s JOIN latest l ON l.rule_id = s.rule_id AND nth = 1
LEFT JOIN ({duck.current_registry()}) r ON r.rule_id = s.rule_id
ORDER BY still_broken DESC, runs_in_error DESC, s.rule_id
"""

CAST_FAILURE_TREND_SQL = """
SELECT run_id, check_time, table_name, column_name, bad_count
FROM dq_cast_failures WHERE check_time >= TIMESTAMP '2024-12-02 00:00:00'
QUALIFY row_number() OVER (PARTITION BY run_id, table_name, column_name ORDER BY check_time DESC, bad_count DESC) = 1
ORDER BY check_time, run_id, table_name, column_name
"""
