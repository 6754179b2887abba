"""One scan per table for every whole-table measure.

Row counts, latest valid times, cast-failure counts and the violation counts
of all predicate rules of a table are aggregates over the same rows, so they
are fused into a single ``agg`` per table. Each aggregate yields one row,
which ``inline`` turns into long form. Spark computes partial aggregates on every partition and
merges one row per partition, so the scan is fully parallel and the driver
receives one small row per measure.

A measure that fails (for example a division by zero inside a rule) fails its
table's scan. Only that table is scanned again, with half of the measures each
time, until the broken measure is found; it is reported as an error and never
hides the others. A measure known to have failed before is computed on its
own from the start, which costs one scan instead of that search.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "rows"
LAST_UPDATED = "last_updated"
BAD_NUMBERS = "bad_numbers"
RULE = "rule"


@dataclass(frozen=True)
class Measure:
    """An aggregate over one table. Time measures yield a timestamp, others a count.

    ``text`` is what a rule's measure counts, as written.
    """

    table: str
    kind: str
    key: str
    expr: Column
    text: str = ""

    @property
    def is_time(self) -> bool:
        return self.kind == LAST_UPDATED


@dataclass(frozen=True)
class MeasureValue:
    value: object
    error: str | None = None


def _long_form(df: DataFrame, measures: list[Measure]) -> DataFrame:
    aliases = [f"m{i}" for i in range(len(measures))]
    one_row = df.agg(*[m.expr.alias(a) for m, a in zip(measures, aliases)])
    items = [
        F.struct(
            F.lit(m.table).alias("table_name"),
            F.lit(m.kind).alias("kind"),
            F.lit(m.key).alias("key"),
            (F.lit(None) if m.is_time else F.col(a)).cast("long").alias("n"),
            (F.col(a) if m.is_time else F.lit(None)).cast("timestamp_ntz").alias("ts"),
        )
        for m, a in zip(measures, aliases)
    ]
    return one_row.select(F.inline(F.array(*items)))


def error_text(exc: Exception) -> str:
    """The whole message of an error, or its kind when it has none."""
    return str(exc).strip() or type(exc).__name__


def _measured(df: DataFrame, measures: list[Measure]) -> dict[tuple[str, str, str], MeasureValue]:
    """The values of all ``measures``; halves them after a failure until the broken one stands alone."""
    try:
        rows = _long_form(df, measures).collect()
    except Exception as exc:
        if len(measures) == 1:
            m = measures[0]
            return {(m.table, m.kind, m.key): MeasureValue(None, error_text(exc))}
        middle = len(measures) // 2
        return _measured(df, measures[:middle]) | _measured(df, measures[middle:])
    return {
        (r["table_name"], r["kind"], r["key"]): MeasureValue(r["ts"] if r["kind"] == LAST_UPDATED else r["n"])
        for r in rows
    }


def measure_tables(
    tables: dict[str, DataFrame], measures: list[Measure], alone: list[Measure] | None = None
) -> dict[tuple[str, str, str], MeasureValue]:
    """Compute all measures, one aggregate per table, the tables as concurrent jobs.

    Each measure of ``alone`` gets a job of its own.
    """
    by_table: dict[str, list[Measure]] = {}
    for m in measures:
        by_table.setdefault(m.table, []).append(m)
    results: dict[tuple[str, str, str], MeasureValue] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for found in pool.map(lambda group: _measured(tables[group[0].table], group), [*by_table.values(), *([m] for m in alone or ())]):
            results.update(found)
    return results
