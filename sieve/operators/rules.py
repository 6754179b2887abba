"""Rule evaluation.

A rule is either a *predicate* (a Spark SQL boolean expression over one
table's rows; its violation count is the number of rows where it is true) or
a *query* (free-form SQL whose first cell is the violation count; it may
join, group or nest). Predicate rules of a table share one scan with the
table's other measures. Query rules go to ``spark.sql`` unchanged, wrapped
as a subquery so that text that is not a query fails to parse and is never
executed. All of them are scalar subqueries of one statement, in which Spark
merges those that aggregate the same table and reuses equal shuffles.

Every rule gets a status: PASS (count 0), FAIL (count above 0) or ERROR
(missing table or column, unparsable text, a failure while running, no row,
a null count, or a statement that is not a query). A broken rule never
stops the others.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sieve.operators.scan import RULE, Measure, MeasureValue, error_text, measure_tables

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"

# Keywords a query can start with; any other statement is reported, never run.
QUERY_STARTS = ("SELECT", "WITH", "VALUES", "FROM", "TABLE")

RESULT_SCHEMA = (
    "rule_id string, rule_name string, table_name string, severity string, "
    "violation_count bigint, status string, error string"
)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_name: str | None
    table_name: str
    rule_sql: str | None
    severity: str | None
    predicate: str | None = None

    @property
    def as_written(self) -> str | None:
        """The rule's own text: its predicate when it has one, else its query."""
        return self.predicate if self.predicate is not None else self.rule_sql


@dataclass(frozen=True)
class RuleResult:
    rule: Rule
    violation_count: int | None
    error: str | None

    @property
    def status(self) -> str:
        if self.error is not None or self.violation_count is None:
            return ERROR
        return FAIL if self.violation_count > 0 else PASS


def rules_from_registry(registry: DataFrame) -> list[Rule]:
    """The registry's rules, collected: it holds one row per rule, a bounded set."""
    cols = ["rule_id", "rule_name", "table_name", "rule_sql", "severity", "predicate"]
    present = [c if c in registry.columns else F.lit(None).cast("string").alias(c) for c in cols]
    rows = registry.select(*present).collect()
    return sorted((Rule(*r) for r in rows), key=lambda r: (r.rule_id is None, r.rule_id or ""))


def predicate_measure(rule: Rule, typed: DataFrame):
    """A counting measure for a predicate rule, or the error that makes it unusable."""
    try:
        probe = typed.select(F.expr(rule.predicate).alias("p"))
        if not isinstance(probe.schema["p"].dataType, BooleanType):
            return None, f"predicate is not a boolean expression: {rule.predicate}"
        count_where(typed, rule.predicate)  # not every expression may stand inside a count
    except Exception as exc:
        return None, error_text(exc)
    return Measure(rule.table_name, RULE, rule.rule_id, F.count_if(F.expr(rule.predicate)), rule.predicate), None


def _all_boolean(typed: DataFrame, rules: list[Rule]) -> bool:
    """Whether every predicate analyses as a boolean over ``typed`` (one analysis)."""
    try:
        probe = typed.select(*[F.expr(r.predicate).alias(f"p{i}") for i, r in enumerate(rules)])
        typed.agg(*[F.count_if(F.expr(r.predicate)) for r in rules])
        return all(isinstance(f.dataType, BooleanType) for f in probe.schema.fields)
    except Exception:
        return False


def count_where(typed: DataFrame, predicate: str) -> DataFrame:
    """One row, ``violation_count``: rows of ``typed`` where ``predicate`` is true."""
    return typed.agg(F.count_if(F.expr(predicate)).cast("long").alias("violation_count"))


def _query_frame(spark: SparkSession, rule: Rule) -> DataFrame:
    text = (rule.rule_sql or "").strip().rstrip(";").strip()
    if not text:
        raise ValueError("rule has no query text")
    try:
        query = spark.sql(f"SELECT * FROM (\n{text}\n) AS rule_query")
    except Exception as exc:
        first = text.split(None, 1)[0].upper() if text.split() else ""
        if first not in QUERY_STARTS and not first.startswith("("):
            raise ValueError(f"not a query ({first} statement); only queries are evaluated, never run") from exc
        raise
    positional = query.toDF(*[f"c{i}" for i in range(len(query.columns))])
    return positional.limit(1).select(F.struct(F.col("c0").try_cast("long").alias("count")))


def _first_cells(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, tuple[object, str | None]]:
    """The first cell of each query and what went wrong, if anything.

    All queries are one statement. If it fails, each query is run on its own.
    """
    if not frames:
        return {}
    cells = [frame.scalar().alias(f"q{i}") for i, frame in enumerate(frames.values())]
    try:
        return {rule_id: (cell, None) for rule_id, cell in zip(frames, spark.range(1).select(*cells).first())}
    except Exception as exc:
        if len(frames) == 1:
            return {next(iter(frames)): (None, error_text(exc))}
    found = {}
    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        for one in pool.map(lambda item: _first_cells(spark, dict([item])), frames.items()):
            found |= one
    return found


def evaluate_query_rules(
    spark: SparkSession, rules: Iterable[Rule], suspects: Collection[str] = ()
) -> dict[str, RuleResult]:
    """Run query rules against the session's views, those of ``suspects`` (rule ids) each on its own."""
    results: dict[str, RuleResult] = {}
    by_id: dict[str, Rule] = {}
    frames: dict[str, DataFrame] = {}
    for rule in rules:
        by_id[rule.rule_id] = rule
        try:
            frames[rule.rule_id] = _query_frame(spark, rule)
        except Exception as exc:
            results[rule.rule_id] = RuleResult(rule, None, error_text(exc))
    batches = [{k: f for k, f in frames.items() if k not in suspects}] + [{k: f} for k, f in frames.items() if k in suspects]
    with ThreadPoolExecutor(max_workers=4) as pool:
        for cells in pool.map(lambda batch: _first_cells(spark, batch), batches):
            for rule_id, (cell, error) in cells.items():
                if error is None and cell is None:
                    error = "query returned no row"
                elif error is None and cell["count"] is None:
                    error = "query returned a null or non-numeric count"
                results[rule_id] = RuleResult(by_id[rule_id], None if error else cell["count"], error)
    return results


#: Views belong to a session, so evaluations within one process take turns.
_VIEWS = threading.RLock()


@contextmanager
def table_views(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """Show tables to rules under their own names; the caller's views of these names come back afterwards."""
    with _VIEWS:
        quoted = {name: "`" + name.replace("`", "``") + "`" for name in tables}
        hidden = {
            name: spark.table(key)
            for name, key in quoted.items()
            if spark.catalog.tableExists(key) and spark.catalog.getTable(key).isTemporary
        }
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(quoted[name])
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in hidden.items():
                df.createOrReplaceTempView(quoted[name])


def evaluate_rules(
    spark: SparkSession,
    typed: dict[str, DataFrame],
    rules: Iterable[Rule],
    extra: Iterable[Measure] = (),
    views: dict[str, DataFrame] | None = None,
    suspects: Collection[str] = (),
    measure: Callable[..., dict[tuple[str, str, str], MeasureValue]] = measure_tables,
) -> tuple[dict[str, RuleResult], dict[tuple[str, str, str], MeasureValue]]:
    """Evaluate every rule; predicate rules share their table's scan with ``extra`` measures.

    ``typed`` holds the frames to scan; ``views`` (default: ``typed``) the
    frames query rules see under the table names. ``suspects`` are ids of rules
    that failed before: each is evaluated on its own, so that it cannot fail a
    scan it shares. ``measure`` computes the measures, by default from the whole
    tables. Returns the rule results by rule id and the values of all measures.
    """
    with table_views(spark, views if views is not None else typed):
        return _evaluate(spark, typed, list(rules), list(extra), suspects, measure)


def _evaluate(
    spark: SparkSession, typed: dict[str, DataFrame], rules: list[Rule], extra: list[Measure], suspects: Collection[str],
    measure: Callable[..., dict[tuple[str, str, str], MeasureValue]],
) -> tuple[dict[str, RuleResult], dict[tuple[str, str, str], MeasureValue]]:
    results: dict[str, RuleResult] = {}
    measures = extra
    predicate_rules: list[Rule] = []
    query_rules: list[Rule] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.predicate is None:
            query_rules.append(rule)
        elif rule.table_name not in typed:
            results[rule.rule_id] = RuleResult(
                rule, None, f"table or view not found: {rule.table_name}"
            )
        else:
            by_table.setdefault(rule.table_name, []).append(rule)
    for table, table_rules in by_table.items():
        if _all_boolean(typed[table], table_rules):
            for rule in table_rules:
                measures.append(Measure(table, RULE, rule.rule_id, F.count_if(F.expr(rule.predicate)), rule.predicate))
                predicate_rules.append(rule)
            continue
        for rule in table_rules:
            counted, error = predicate_measure(rule, typed[table])
            if error is not None:
                results[rule.rule_id] = RuleResult(rule, None, error)
            else:
                measures.append(counted)
                predicate_rules.append(rule)
    # The fused table scans and the query rules are independent: run them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        apart = lambda m: m.kind == RULE and m.key in suspects
        shared = [m for m in measures if not apart(m)]
        scanned = pool.submit(measure, typed, shared, [m for m in measures if apart(m)])
        queried = None
        if query_rules:
            queried = pool.submit(evaluate_query_rules, spark, query_rules, suspects)
        values = scanned.result()
        if queried is not None:
            results.update(queried.result())
    for rule in predicate_rules:
        v = values.get((rule.table_name, RULE, rule.rule_id))
        if v is None or v.error is not None:
            results[rule.rule_id] = RuleResult(rule, None, v.error if v else "not evaluated")
        else:
            results[rule.rule_id] = RuleResult(rule, int(v.value), None)
    return results, values


def results_frame(spark: SparkSession, results: Iterable[RuleResult]) -> DataFrame:
    """One row per rule: id, name, table, severity, count, status and error."""
    rows = [
        (
            r.rule.rule_id,
            r.rule.rule_name,
            r.rule.table_name,
            r.rule.severity,
            r.violation_count if r.status != ERROR else None,
            r.status,
            r.error,
        )
        for r in sorted(results, key=lambda r: r.rule.rule_id)
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
