"""Monitoring dashboard queries over the logs and the registry.

Each is a pure function from a log (and the report time ``as_of``) to a
small DataFrame. Look-backs keep rows with ``check_time`` at or after
``as_of`` minus the window, with no upper bound. They also bound
``check_date`` (a day early, as a margin) so a log partitioned by day is
pruned to the window before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.config import ALERT_SEVERITIES
from sieve.functions.times import ts_literal


def lookback_filter(log: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows of the last ``days`` days before ``as_of`` (inclusive), and any later rows."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    first_day = F.date_sub(F.to_date(since), 1)
    return log.where((F.col("check_date") >= first_day) & (F.col("check_time") >= since))


def pass_rate(rows: DataFrame, name: str) -> DataFrame:
    """One row: percent of rows whose status is 'PASS', rounded half away from zero to 2 places.

    Integer arithmetic keeps it exact: round(10000 * passed / n) is
    floor((20000 * passed + n) / (2 * n)). Null when there are no rows.
    """
    counts = rows.agg(
        F.count_if(F.col("status") == "PASS").cast("long").alias("passed"),
        F.count(F.lit(1)).cast("long").alias("checks"),
    )
    percent = F.expr(
        "CASE WHEN checks > 0 THEN CAST(CAST((20000 * passed + checks) DIV (2 * checks) "
        "AS DECIMAL(20, 0)) / 100 AS DOUBLE) END"
    )
    return counts.select(percent.alias(name))


def tables_monitored(freshness_log: DataFrame) -> DataFrame:
    return freshness_log.agg(F.count_distinct("table_name").alias("total_tables"))


def freshness_pass_rate(freshness_log: DataFrame, as_of: str) -> DataFrame:
    return pass_rate(lookback_filter(freshness_log, as_of, 7), "pass_percent")


def completeness_pass_rate(completeness_log: DataFrame, as_of: str) -> DataFrame:
    return pass_rate(lookback_filter(completeness_log, as_of, 7), "completeness_pass_percent")


def total_rules(registry: DataFrame) -> DataFrame:
    return registry.agg(F.count(F.lit(1)).alias("total_rules"))


def _alerting(df: DataFrame) -> Column:
    return F.col("severity").isin(list(ALERT_SEVERITIES))


def high_severity_total(violations: DataFrame, as_of: str) -> DataFrame:
    recent = lookback_filter(violations, as_of, 7).where(_alerting(violations))
    return recent.agg(F.sum("violation_count").cast("long").alias("total_high_violations"))


def freshness_by_table(freshness_log: DataFrame, as_of: str) -> DataFrame:
    recent = lookback_filter(freshness_log, as_of, 7)
    return (
        recent.groupBy("table_name", "status")
        .agg(F.max("last_updated").alias("max_time"), F.max("delay_minutes").alias("max_delay"))
        .select("table_name", "max_time", "max_delay", "status")
        .orderBy(F.desc_nulls_first("max_delay"), F.asc_nulls_first("table_name"), F.asc_nulls_first("status"))
    )


def latest_completeness(completeness_log: DataFrame) -> DataFrame:
    """Newest row per table; ties: larger row_count, larger minimum, smaller status.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per table.
    """
    newest_first = Window.partitionBy("table_name").orderBy(
        F.desc_nulls_last("check_time"),
        F.desc_nulls_last("row_count"),
        F.desc_nulls_last("expected_min_rows"),
        F.asc_nulls_last("status"),
    )
    return (
        completeness_log.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select("table_name", "row_count", "expected_min_rows", "status", "check_time")
        .orderBy(F.asc_nulls_first("table_name"))
    )


def top_violated_rules(violations: DataFrame, as_of: str, k: int = 10) -> DataFrame:
    recent = lookback_filter(violations, as_of, 7)
    return (
        recent.groupBy("rule_name", "severity")
        .agg(F.sum("violation_count").cast("long").alias("total_violations"))
        .orderBy(
            F.desc_nulls_last("total_violations"),
            F.asc_nulls_first("rule_name"),
            F.asc_nulls_first("severity"),
        )
        .limit(k)
        .select("rule_name", "total_violations", "severity")
    )


def violation_trend(violations: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    recent = lookback_filter(violations, as_of, days)
    return (
        recent.groupBy(F.to_date("check_time").alias("day"))
        .agg(F.sum("violation_count").cast("long").alias("total_violations"))
        .orderBy("day")
    )


def violation_trend_by_table(violations: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    recent = lookback_filter(violations, as_of, days)
    return (
        recent.groupBy(F.to_date("check_time").alias("day"), "table_name")
        .agg(F.sum("violation_count").cast("long").alias("total"))
        .orderBy("day", F.asc_nulls_first("table_name"))
    )


def outstanding_violations(violations: DataFrame) -> DataFrame:
    return (
        violations.where(_alerting(violations) & ~F.col("alert_sent"))
        .select("table_name", "rule_name", "violation_count", "severity", "check_time", "alert_sent")
        .orderBy(
            F.desc_nulls_last("check_time"),
            F.asc_nulls_first("table_name"),
            F.asc_nulls_first("rule_name"),
        )
    )


def violation_trend_by_rule(violations: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Violating rows per day and rule id: a renamed rule stays one series."""
    recent = lookback_filter(violations, as_of, days)
    return (
        recent.groupBy(F.to_date("check_time").alias("day"), "rule_id")
        .agg(F.sum("violation_count").cast("long").alias("total"))
        .orderBy("day", F.asc_nulls_first("rule_id"))
    )


def _newest(log: DataFrame, value: str, alias: str) -> DataFrame:
    """Per table, ``value`` and check time of its newest row (ties: larger value)."""
    newest = log.groupBy("table_name").agg(F.max(F.struct("check_time", value)).alias("_n"))
    return newest.select(
        "table_name", F.col(f"_n.{value}").alias(alias), F.col("_n.check_time").alias(f"{alias}_at")
    )


def table_health(
    freshness_log: DataFrame, completeness_log: DataFrame, violations: DataFrame
) -> DataFrame:
    """One row per table seen in any log: newest freshness and completeness status
    with their check times, and the number of unsent high and critical violations.

    Each input is first folded to one row per table (partial aggregation), so the
    joins only move one row per table.
    """
    fresh = _newest(freshness_log, "status", "freshness_status")
    complete = _newest(completeness_log, "status", "completeness_status")
    open_alerts = violations.groupBy("table_name").agg(
        F.count_if(_alerting(violations) & ~F.col("alert_sent")).cast("long").alias("open_alerts")
    )
    return (
        fresh.join(complete, "table_name", "full")
        .join(open_alerts, "table_name", "full")
        .select(
            "table_name",
            "freshness_status",
            "freshness_status_at",
            "completeness_status",
            "completeness_status_at",
            F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts"),
        )
        .orderBy(F.asc_nulls_first("table_name"))
    )
