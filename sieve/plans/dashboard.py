"""Dashboard jobs: each tile, table and chart over a folder's logs, and a full refresh."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF, REGISTRY_SEED_CUTOFF
from sieve.operators import reports
from sieve.operators.logs import VIOLATIONS_LOG, violation_log
from sieve.operators.registry import current_registry
from sieve.plans.duck import current_registry as registry_sql
from sieve.session import scratch_dir
from sieve.sources.tables import read_table


def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return violation_log(spark, folder) if name == VIOLATIONS_LOG else read_table(spark, folder, name)


def tables_monitored(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct tables the freshness log has ever covered."""
    return reports.tables_monitored(_log(spark, folder, "dq_freshness_log"))


def freshness_pass_rate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Percent of freshness checks of the last seven days that passed."""
    return reports.freshness_pass_rate(_log(spark, folder, "dq_freshness_log"), as_of)


def completeness_pass_rate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Percent of completeness checks of the last seven days that passed."""
    return reports.completeness_pass_rate(_log(spark, folder, "dq_completeness_log"), as_of)


def total_rules(spark: SparkSession, folder: str) -> DataFrame:
    """How many rules the current registry holds."""
    registry = current_registry(_log(spark, folder, "dq_rule_config"), REGISTRY_SEED_CUTOFF)
    return reports.total_rules(registry)


def high_severity_total(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violating rows reported by high and critical rules in the last seven days."""
    return reports.high_severity_total(_log(spark, folder, "dq_violations"), as_of)


def freshness_by_table(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per table and status over seven days: latest data time and largest delay."""
    return reports.freshness_by_table(_log(spark, folder, "dq_freshness_log"), as_of)


def latest_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """The newest completeness result of every table ever checked."""
    return reports.latest_completeness(_log(spark, folder, "dq_completeness_log"))


def top_violated_rules(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten rule names with the most violating rows in the last seven days."""
    return reports.top_violated_rules(_log(spark, folder, "dq_violations"), as_of)


def violation_trend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violating rows per day over the last thirty days."""
    return reports.violation_trend(_log(spark, folder, "dq_violations"), as_of)


def violation_trend_by_table(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violating rows per day and table over the last thirty days."""
    return reports.violation_trend_by_table(_log(spark, folder, "dq_violations"), as_of)


def outstanding_violations(spark: SparkSession, folder: str) -> DataFrame:
    """All unsent high and critical violations, newest first."""
    return reports.outstanding_violations(_log(spark, folder, "dq_violations"))


def violation_trend_by_rule(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violating rows per day and rule id over the last thirty days."""
    return reports.violation_trend_by_rule(_log(spark, folder, "dq_violations"), as_of)


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: newest freshness and completeness status and open high-severity alerts."""
    return reports.table_health(
        _log(spark, folder, "dq_freshness_log"),
        _log(spark, folder, "dq_completeness_log"),
        _log(spark, folder, "dq_violations"),
    )


def lookback_filter(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violation log rows of the last seven days before ``as_of`` (no upper bound)."""
    return reports.lookback_filter(_log(spark, folder, "dq_violations"), as_of, 7)


def dashboard_results(
    violations: DataFrame,
    freshness_log: DataFrame,
    completeness_log: DataFrame,
    registry: DataFrame,
    as_of: str,
) -> dict[str, DataFrame]:
    """All eleven dashboard results. The 30-day violation window serves the 7-day ones too."""
    recent = reports.lookback_filter(violations, as_of, 30)
    return {
        "tables_monitored": reports.tables_monitored(freshness_log),
        "freshness_pass_rate": reports.freshness_pass_rate(freshness_log, as_of),
        "completeness_pass_rate": reports.completeness_pass_rate(completeness_log, as_of),
        "total_rules": reports.total_rules(registry),
        "high_severity_total": reports.high_severity_total(recent, as_of),
        "freshness_by_table": reports.freshness_by_table(freshness_log, as_of),
        "latest_completeness": reports.latest_completeness(completeness_log),
        "top_violated_rules": reports.top_violated_rules(recent, as_of),
        "violation_trend": reports.violation_trend(recent, as_of),
        "violation_trend_by_table": reports.violation_trend_by_table(recent, as_of),
        "outstanding_violations": reports.outstanding_violations(violations),
    }


#: Results that grow with the logs; the others have at most a few rows per table, rule or day.
UNBOUNDED = ("outstanding_violations",)


def write_results(spark: SparkSession, results: dict[str, DataFrame], base: str) -> DataFrame:
    """Store each result as a table under the new folder ``base``, as concurrent Spark jobs.

    Returns one row per result: its name, row count (observed while writing) and path.
    """

    def write(item):
        name, df = item
        path = os.path.join(base, name)
        rows = Observation(f"dashboard_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(rows, F.count(F.lit(1)).alias("n"))
        (observed if name in UNBOUNDED else observed.coalesce(1)).write.mode("errorifexists").parquet(path)
        return name, int(rows.get["n"]), path

    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(write, results.items()))
    return spark.createDataFrame(written, "result_name string, row_count bigint, path string").orderBy(
        F.col("result_name")
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Recompute all eleven dashboard results and store each as a table.

    The results go to a new folder under ``out_dir`` (one per refresh, so a
    reader never sees a half-written refresh). Returns one row per result:
    its name, row count and path.
    """
    base = os.path.join(out_dir, f"refresh-{uuid.uuid4().hex[:12]}") if out_dir else scratch_dir(spark, "dashboard")
    registry = current_registry(_log(spark, folder, "dq_rule_config"), REGISTRY_SEED_CUTOFF)
    results = dashboard_results(
        _log(spark, folder, "dq_violations"),
        _log(spark, folder, "dq_freshness_log"),
        _log(spark, folder, "dq_completeness_log"),
        registry,
        as_of,
    )
    return write_results(spark, results, base)


# Expected results as SQL (DuckDB) for the dashboard queries at the default report time.
TABLES_MONITORED_SQL = """
SELECT CAST(COUNT(DISTINCT table_name) AS BIGINT) AS total_tables FROM dq_freshness_log
"""

FRESHNESS_PASS_RATE_SQL = """
SELECT CAST(CASE WHEN COUNT(*) > 0 THEN
    ((20000 * COUNT(*) FILTER (WHERE status = 'PASS') + COUNT(*)) // (2 * COUNT(*))) / 100.0 END AS DOUBLE)
    AS pass_percent
FROM dq_freshness_log WHERE check_time >= TIMESTAMP '2024-12-25 00:00:00'
"""

COMPLETENESS_PASS_RATE_SQL = """
SELECT CAST(CASE WHEN COUNT(*) > 0 THEN
    ((20000 * COUNT(*) FILTER (WHERE status = 'PASS') + COUNT(*)) // (2 * COUNT(*))) / 100.0 END AS DOUBLE)
    AS completeness_pass_percent
FROM dq_completeness_log WHERE check_time >= TIMESTAMP '2024-12-25 00:00:00'
"""

TOTAL_RULES_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rules FROM ({registry_sql()})
"""

HIGH_SEVERITY_TOTAL_SQL = """
SELECT CAST(SUM(violation_count) AS BIGINT) AS total_high_violations FROM dq_violations
WHERE severity IN ('high', 'critical') AND check_time >= TIMESTAMP '2024-12-25 00:00:00'
"""

FRESHNESS_BY_TABLE_SQL = """
SELECT table_name, MAX(last_updated) AS max_time, MAX(delay_minutes) AS max_delay, status
FROM dq_freshness_log WHERE check_time >= TIMESTAMP '2024-12-25 00:00:00'
GROUP BY table_name, status
ORDER BY max_delay DESC NULLS FIRST
"""

LATEST_COMPLETENESS_SQL = """
SELECT table_name, row_count, expected_min_rows, status, check_time FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name
        ORDER BY check_time DESC, row_count DESC, expected_min_rows DESC, status ASC) AS rn
    FROM dq_completeness_log)
WHERE rn = 1 ORDER BY table_name
"""

TOP_VIOLATED_RULES_SQL = """
SELECT rule_name, CAST(SUM(violation_count) AS BIGINT) AS total_violations, severity
FROM dq_violations WHERE check_time >= TIMESTAMP '2024-12-25 00:00:00'
GROUP BY rule_name, severity
ORDER BY total_violations DESC, rule_name ASC NULLS FIRST, severity ASC NULLS FIRST
LIMIT 10
"""

VIOLATION_TREND_SQL = """
SELECT CAST(check_time AS DATE) AS day, CAST(SUM(violation_count) AS BIGINT) AS total_violations
FROM dq_violations WHERE check_time >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1 ORDER BY 1
"""

VIOLATION_TREND_BY_TABLE_SQL = """
SELECT CAST(check_time AS DATE) AS day, table_name, CAST(SUM(violation_count) AS BIGINT) AS total
FROM dq_violations WHERE check_time >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1, 2 ORDER BY 1, 2
"""

OUTSTANDING_VIOLATIONS_SQL = """
SELECT table_name, rule_name, violation_count, severity, check_time, alert_sent
FROM dq_violations WHERE severity IN ('high', 'critical') AND NOT alert_sent
ORDER BY check_time DESC
"""

LOOKBACK_FILTER_SQL = """
SELECT * FROM dq_violations WHERE check_time >= TIMESTAMP '2024-12-25 00:00:00'
"""

VIOLATION_TREND_BY_RULE_SQL = """
SELECT CAST(check_time AS DATE) AS day, rule_id, CAST(SUM(violation_count) AS BIGINT) AS total
FROM dq_violations WHERE check_time >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1, 2 ORDER BY 1, 2
"""

TABLE_HEALTH_SQL = """
WITH f AS (
    SELECT table_name, arg_max(status, (check_time, status)) AS freshness_status,
        MAX(check_time) AS freshness_status_at
    FROM dq_freshness_log GROUP BY table_name),
c AS (
    SELECT table_name, arg_max(status, (check_time, status)) AS completeness_status,
        MAX(check_time) AS completeness_status_at
    FROM dq_completeness_log GROUP BY table_name),
v AS (
    SELECT table_name, COUNT(*) FILTER (WHERE severity IN ('high', 'critical') AND NOT alert_sent) AS open_alerts
    FROM dq_violations GROUP BY table_name),
t AS (SELECT table_name FROM f UNION SELECT table_name FROM c UNION SELECT table_name FROM v)
SELECT t.table_name, f.freshness_status, f.freshness_status_at, c.completeness_status,
    c.completeness_status_at, CAST(COALESCE(v.open_alerts, 0) AS BIGINT) AS open_alerts
FROM t LEFT JOIN f USING (table_name) LEFT JOIN c USING (table_name) LEFT JOIN v USING (table_name)
ORDER BY t.table_name NULLS FIRST
"""
