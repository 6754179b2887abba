"""Jobs on the time of the data: gaps in monitored tables, and when bad rows arose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import CSV_TABLES, DEFAULT_AS_OF, FRESHNESS_SPECS
from sieve.functions.times import parse_timestamp
from sieve.operators.rules import predicate_measure, rules_from_registry
from sieve.operators.timelines import time_gaps, violations_by_day
from sieve.plans import duck
from sieve.plans.checks import typed_views
from sieve.plans.rules import registry_rules
from sieve.session import ensure_utc


def data_gaps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every stretch longer than its service level in which a monitored table has no data.

    A freshness check sees only the newest time; this finds the holes before it.
    """
    ensure_utc(spark)
    views = typed_views(spark, folder, {s.table for s in FRESHNESS_SPECS})
    return reduce(
        DataFrame.unionByName,
        [
            time_gaps(views[s.table], s, as_of).select(F.lit(s.table).alias("table_name"), F.lit(s.column).alias("column_name"), "*")
            for s in FRESHNESS_SPECS
        ],
    )


def violations_by_data_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and violations of each predicate rule by the day of the data.

    A new rule so has a history from its first run. Covers the tables with a
    freshness spec, whose time column gives the day; rows without a valid time
    have the day null. Rules that cannot be evaluated are left out.
    """
    ensure_utc(spark)
    columns = {s.table: s.column for s in FRESHNESS_SPECS}
    views = typed_views(spark, folder, columns)
    rules = [r for r in rules_from_registry(registry_rules(spark, folder)) if r.predicate is not None and r.table_name in views]
    found = []
    for table, column in columns.items():
        usable = [r for r in rules if r.table_name == table and predicate_measure(r, views[table])[1] is None]
        found += violations_by_day(views[table], parse_timestamp(F.col(column)), usable)
    if not found:
        schema = "rule_id string, table_name string, day date, row_count bigint, violation_count bigint"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)


def _times_sql() -> str:
    parts = []
    for spec in FRESHNESS_SPECS:
        value = duck.csv_null(spec.column) if spec.table in CSV_TABLES else duck.db_null(spec.column)
        parts.append(
            f"SELECT DISTINCT '{spec.table}' AS table_name, '{spec.column}' AS column_name, {duck.ts(value)} AS time, "
            f"{int(spec.sla_minutes * 60_000_000)} AS allowed, TIMESTAMP '{spec.expected_start} 00:00:00' AS start FROM {spec.table}"
        )
    return "\nUNION ALL\n".join(parts)


# Expected result as SQL (DuckDB) at the default check time.
DATA_GAPS_SQL = f"""
WITH neighbours AS (
    SELECT table_name, column_name, time, lead(time) OVER (PARTITION BY table_name ORDER BY time) AS next, allowed
    FROM ({_times_sql()}) WHERE time BETWEEN start AND TIMESTAMP '2025-01-01 00:00:00'
), lengths AS (
    SELECT *, epoch_us(coalesce(next, TIMESTAMP '2025-01-01 00:00:00')) - epoch_us(time) AS length FROM neighbours
)
SELECT table_name, column_name, time AS gap_start, next AS gap_end, length / 60000000.0 AS gap_minutes
FROM lengths WHERE length > allowed
"""
