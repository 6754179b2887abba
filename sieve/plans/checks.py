"""The check engine: every whole-table measure and predicate rule in one scan per table.

``run_checks`` reads the source tables once each. Row counts, the latest
valid time of each freshness column, cast failures per numeric column and
every valid predicate rule are aggregated together; query rules run beside
them as one statement. Results come back as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import (
    COMPLETENESS_SPECS,
    CSV_TABLES,
    DEFAULT_AS_OF,
    FRESHNESS_SPECS,
    NUMERIC_OVERLAY,
    SOURCE_TABLES,
    CompletenessSpec,
    FreshnessSpec,
)
from sieve.functions.text import null_if_word
from sieve.functions.times import parse_timestamp
from sieve.plans import duck
from sieve.operators.increments import FileResults
from sieve.operators.observability import (
    cast_failure_measures,
    completeness_results,
    freshness_results,
    last_updated_measure,
    row_count_measure,
)
from sieve.operators.rules import Rule, RuleResult, evaluate_rules, results_frame
from sieve.operators.scan import BAD_NUMBERS, ROWS, MeasureValue, measure_tables
from sieve.operators.typing import null_normalize, null_words_for, scan_view, schema_cast, stage_as_text, typed_view
from sieve.session import ensure_utc
from sieve.sources.tables import read_table, read_tables


@dataclass
class CheckOutcome:
    rule_results: dict[str, RuleResult]
    values: dict[tuple[str, str, str], MeasureValue]
    freshness: DataFrame
    completeness: DataFrame
    row_counts: DataFrame
    cast_failures: DataFrame
    rules: DataFrame


def run_checks(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    rules: Iterable[Rule] = (),
    as_of: str = DEFAULT_AS_OF,
    freshness_specs: Iterable[FreshnessSpec] = FRESHNESS_SPECS,
    completeness_specs: Iterable[CompletenessSpec] = COMPLETENESS_SPECS,
    overlay: Mapping[str, Iterable[str]] = NUMERIC_OVERLAY,
    csv_tables: Iterable[str] = CSV_TABLES,
    count_rows: bool = True,
    count_cast_failures: bool = True,
    suspects: Collection[str] = (),
    file_results: FileResults | None = None,
) -> CheckOutcome:
    """Freshness, completeness, row counts, cast failures and rules over staged tables.

    Rules whose ids are in ``suspects`` failed lately and are evaluated on their own.
    With ``file_results``, only files that are new or changed since they were stored are scanned.
    """
    ensure_utc(spark)
    freshness_specs = [s for s in freshness_specs if s.table in raw]
    completeness_specs = [s for s in completeness_specs if s.table in raw]
    rules = list(rules)
    scans = {t: scan_view(df, t, overlay, csv_tables) for t, df in raw.items()}
    views = None
    if any(r.predicate is None for r in rules):
        views = {t: scans[t].select(*raw[t].columns) for t in raw}
    measures = [last_updated_measure(s.table, s.column) for s in freshness_specs]
    counted = set(raw) if count_rows else {s.table for s in completeness_specs}
    measures += [row_count_measure(t) for t in sorted(counted)]
    if count_cast_failures:
        for t in raw:
            measures += cast_failure_measures(t, scans[t].columns, overlay)
    measure = file_results.measure if file_results else measure_tables
    results, values = evaluate_rules(spark, scans, rules, measures, views=views, suspects=suspects, measure=measure)
    row_counts = spark.createDataFrame(
        [(t, values[(t, ROWS, "")].value) for t in sorted(counted) if (t, ROWS, "") in values],
        "table_name string, row_count bigint",
    )
    failures = spark.createDataFrame(
        [
            (t, c, values[(t, BAD_NUMBERS, c)].value)
            for t in raw
            for c in overlay.get(t, ())
            if (t, BAD_NUMBERS, c) in values
        ],
        "table_name string, column_name string, bad_count bigint",
    )
    return CheckOutcome(
        rule_results=results,
        values=values,
        freshness=freshness_results(spark, freshness_specs, values, as_of),
        completeness=completeness_results(spark, completeness_specs, values, as_of),
        row_counts=row_counts,
        cast_failures=failures,
        rules=results_frame(spark, results.values()),
    )


def _freshness_tables() -> list[str]:
    return sorted({s.table for s in FRESHNESS_SPECS})


def last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid time of each monitored time column; unparsable text is ignored."""
    out = run_checks(
        spark, read_tables(spark, folder, _freshness_tables()), count_rows=False,
        count_cast_failures=False, completeness_specs=(),
    )
    return out.freshness.select("table_name", "column_name", "last_updated")


def freshness_delay(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fractional minutes from each monitored table's latest valid time to ``as_of``."""
    out = run_checks(
        spark, read_tables(spark, folder, _freshness_tables()), as_of=as_of, count_rows=False,
        count_cast_failures=False, completeness_specs=(),
    )
    return out.freshness.select("table_name", "column_name", "delay_minutes")


def freshness_check(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """PASS, FAIL or SKIPPED per monitored table against its SLA and expected start."""
    out = run_checks(
        spark, read_tables(spark, folder, _freshness_tables()), as_of=as_of, count_rows=False,
        count_cast_failures=False, completeness_specs=(),
    )
    return out.freshness


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of every source table, repeats and all-null rows included."""
    out = run_checks(
        spark, read_tables(spark, folder, SOURCE_TABLES), freshness_specs=(),
        completeness_specs=(), count_cast_failures=False,
    )
    return out.row_counts


def completeness_check(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """PASS when each monitored table holds at least its minimum row count."""
    tables = sorted({s.table for s in COMPLETENESS_SPECS})
    out = run_checks(
        spark, read_tables(spark, folder, tables), as_of=as_of, freshness_specs=(),
        count_rows=False, count_cast_failures=False,
    )
    return out.completeness


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per overlay numeric column: present values that are not numbers."""
    tables = [t for t in SOURCE_TABLES if NUMERIC_OVERLAY.get(t)]
    out = run_checks(
        spark, read_tables(spark, folder, tables), freshness_specs=(), completeness_specs=(),
        count_rows=False,
    )
    return out.cast_failures


def null_normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions export with empty values and CSV null words made null."""
    df = read_table(spark, folder, "customer_transactions")
    return null_normalize(df, null_words_for("customer_transactions", CSV_TABLES))


def schema_cast_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as rules read them: empty strings null, overlay columns as doubles."""
    df = read_table(spark, folder, "order_items")
    normalized = null_normalize(df, null_words_for("order_items", CSV_TABLES))
    return schema_cast(normalized, NUMERIC_OVERLAY["order_items"])


def parse_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's date text as stored and its parsed timestamp (null when malformed).

    The parse reads the value after null words are made null, so a null word
    never parses.
    """
    df = read_table(spark, folder, "customer_transactions")
    normalized = null_if_word("transaction_date", null_words_for("customer_transactions", CSV_TABLES))
    return df.select("transaction_id", "transaction_date", parse_timestamp(normalized).alias("parsed"))


def completeness_log_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The completeness log with every column turned into text."""
    return stage_as_text(read_table(spark, folder, "dq_completeness_log"))


def typed_views(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """The source tables of ``folder`` as rules read them."""
    return {t: typed_view(df, t) for t, df in read_tables(spark, folder, names).items()}


# Expected results as SQL (DuckDB) for the check queries at the default check time.
_CT = "customer_transactions"
_CT_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "amount", "category", "location")

NULL_NORMALIZE_SQL = (
    "SELECT " + ", ".join(f"{duck.csv_null(c)} AS {c}" for c in _CT_COLUMNS) + f" FROM {_CT}"
)

SCHEMA_CAST_SQL = f"""
SELECT {duck.db_null('order_id')} AS order_id, {duck.num(duck.db_null('order_item_id'))} AS order_item_id,
    {duck.db_null('product_id')} AS product_id, {duck.db_null('seller_id')} AS seller_id,
    {duck.db_null('shipping_limit_date')} AS shipping_limit_date,
    {duck.num(duck.db_null('price'))} AS price, {duck.num(duck.db_null('freight_value'))} AS freight_value
FROM order_items
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT transaction_id, transaction_date, {duck.ts(duck.csv_null('transaction_date'))} AS parsed
FROM {_CT}
"""


def _cast_failure_sql() -> str:
    parts = []
    for table in SOURCE_TABLES:
        for column in NUMERIC_OVERLAY.get(table, ()):
            value = duck.csv_null(column) if table in CSV_TABLES else duck.db_null(column)
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                f"CAST(COUNT(*) FILTER (WHERE {value} IS NOT NULL AND {duck.num(value)} IS NULL) AS BIGINT) "
                f"AS bad_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CAST_FAILURES_SQL = _cast_failure_sql()

ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in SOURCE_TABLES
)


def _latest_sql() -> str:
    parts = []
    for spec in FRESHNESS_SPECS:
        value = duck.csv_null(spec.column) if spec.table in CSV_TABLES else duck.db_null(spec.column)
        parts.append(
            f"SELECT '{spec.table}' AS table_name, '{spec.column}' AS column_name, "
            f"MAX({duck.ts(value)}) AS last_updated, {float(spec.sla_minutes)} AS sla, "
            f"TIMESTAMP '{spec.expected_start} 00:00:00' AS start FROM {spec.table}"
        )
    return "\nUNION ALL\n".join(parts)


LAST_UPDATED_SQL = f"SELECT table_name, column_name, last_updated FROM ({_latest_sql()})"

_DELAY = "(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_updated)) / 60000000.0"

FRESHNESS_DELAY_SQL = f"SELECT table_name, column_name, {_DELAY} AS delay_minutes FROM ({_latest_sql()})"

FRESHNESS_CHECK_SQL = f"""
SELECT table_name, column_name, last_updated, TIMESTAMP '2025-01-01 00:00:00' AS check_time,
    CASE WHEN last_updated IS NULL THEN 'FAIL' WHEN last_updated < start THEN 'SKIPPED'
         WHEN {_DELAY} > sla THEN 'FAIL' ELSE 'PASS' END AS status,
    {_DELAY} AS delay_minutes
FROM ({_latest_sql()})
"""

COMPLETENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({int(s.min_rows)} AS BIGINT) AS expected_min_rows, TIMESTAMP '2025-01-01 00:00:00' AS check_time, "
    f"CASE WHEN COUNT(*) >= {int(s.min_rows)} THEN 'PASS' ELSE 'FAIL' END AS status FROM {s.table}"
    for s in COMPLETENESS_SPECS
)

STAGE_AS_TEXT_SQL = """
SELECT run_id, table_name, CAST(row_count AS VARCHAR) AS row_count,
    CAST(expected_min_rows AS VARCHAR) AS expected_min_rows,
    CASE WHEN microsecond(check_time) % 1000000 = 0 THEN strftime(check_time, '%Y-%m-%d %H:%M:%S')
         ELSE rtrim(strftime(check_time, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS check_time,
    status, strftime(check_date, '%Y-%m-%d') AS check_date
FROM dq_completeness_log
"""
