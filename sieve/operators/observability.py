"""Observability checks: freshness and completeness of monitored tables.

The whole-table aggregates behind them (latest valid time, row count, cast
failures) are ``Measure``s, so they join the fused per-table scan. The
judging itself runs on the one-row-per-spec results with Spark expressions.

Freshness: the latest valid time of a table's time column (text that does
not parse is ignored) is compared with the check time. The delay is in
fractional minutes and negative for data in the future. Status is FAIL when
no value parses, SKIPPED when the latest time lies before the spec's
expected start, FAIL when the delay exceeds the SLA (strictly), else PASS.

Completeness: PASS when the table holds at least the minimum row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sieve.functions.schemas import flat_schema

from sieve.config import CompletenessSpec, FreshnessSpec
from sieve.functions.numbers import is_bad_number
from sieve.functions.times import minutes_between, parse_timestamp, ts_literal
from sieve.operators.scan import BAD_NUMBERS, LAST_UPDATED, ROWS, Measure, MeasureValue
from sieve.operators.typing import RAW_PREFIX

FRESHNESS_INPUT = flat_schema(
    "table_name string, column_name string, last_updated timestamp_ntz, "
    "sla_minutes double, expected_start string"
)


def row_count_measure(table: str) -> Measure:
    return Measure(table, ROWS, "", F.count(F.lit(1)))


def last_updated_measure(table: str, column: str) -> Measure:
    return Measure(table, LAST_UPDATED, column, F.max(parse_timestamp(F.col(column))))


def cast_failure_measures(
    table: str, scan_columns: Iterable[str], overlay: Mapping[str, Iterable[str]]
) -> list[Measure]:
    present = set(scan_columns)
    return [
        Measure(table, BAD_NUMBERS, c, F.count_if(is_bad_number(F.col(RAW_PREFIX + c))))
        for c in overlay.get(table, ())
        if RAW_PREFIX + c in present
    ]


def judge_freshness(latest: DataFrame, as_of: str) -> DataFrame:
    """Add check_time, delay_minutes and status to (table, column, last_updated, sla, start)."""
    check_time = ts_literal(as_of)
    start = F.col("expected_start").cast("date").cast("timestamp_ntz")
    delay = minutes_between(F.col("last_updated"), check_time)
    status = (
        F.when(F.col("last_updated").isNull(), F.lit("FAIL"))
        .when(start.isNotNull() & (F.col("last_updated") < start), F.lit("SKIPPED"))
        .when(delay > F.col("sla_minutes"), F.lit("FAIL"))
        .otherwise(F.lit("PASS"))
    )
    return latest.select(
        "table_name",
        "column_name",
        "last_updated",
        check_time.alias("check_time"),
        status.alias("status"),
        delay.alias("delay_minutes"),
    )


def freshness_results(
    spark: SparkSession,
    specs: Iterable[FreshnessSpec],
    values: Mapping[tuple[str, str, str], MeasureValue],
    as_of: str,
) -> DataFrame:
    """One judged row per freshness spec from the measured latest times."""
    rows = []
    for s in specs:
        v = values.get((s.table, LAST_UPDATED, s.column))
        rows.append(
            (s.table, s.column, v.value if v else None, float(s.sla_minutes), s.expected_start)
        )
    return judge_freshness(spark.createDataFrame(rows, FRESHNESS_INPUT), as_of)


def completeness_results(
    spark: SparkSession,
    specs: Iterable[CompletenessSpec],
    values: Mapping[tuple[str, str, str], MeasureValue],
    as_of: str,
) -> DataFrame:
    """One judged row per completeness spec from the measured row counts."""
    rows = []
    for s in specs:
        v = values.get((s.table, ROWS, ""))
        rows.append((s.table, v.value if v else None, int(s.min_rows)))
    latest = spark.createDataFrame(
        rows, "table_name string, row_count bigint, expected_min_rows bigint"
    )
    status = F.when(F.col("row_count") >= F.col("expected_min_rows"), "PASS").otherwise("FAIL")
    return latest.select(
        "table_name",
        "row_count",
        "expected_min_rows",
        ts_literal(as_of).alias("check_time"),
        status.alias("status"),
    )
