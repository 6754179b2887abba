"""Measures along the time of the data itself: holes in it, and bad rows per day.

Both fold a table to few rows before anything is put in order: stretches of
time for gaps, days for rules. No task sees a table's rows in one sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.config import FreshnessSpec
from sieve.functions.times import minutes_between, parse_timestamp, ts_literal
from sieve.operators.rules import Rule
from sieve.session import checkpoint

EPOCH = "1970-01-01 00:00:00"


def time_gaps(typed: DataFrame, spec: FreshnessSpec, as_of: str) -> DataFrame:
    """(gap_start, gap_end, gap_minutes): stretches without data that are longer than the service level.

    Times in one stretch of the service level's length cannot have a gap
    between them, so the first and last time of every stretch say all. Their
    number depends on the period and the service level, not on the rows.
    ``gap_end`` is null for the gap that lasts until ``as_of``.
    """
    allowed = round(spec.sla_minutes * 60_000_000)
    time = parse_timestamp(F.col(spec.column)).alias("time")
    times = typed.select(time).where(F.col("time") <= ts_literal(as_of))
    if spec.expected_start is not None:
        times = times.where(F.col("time") >= ts_literal(f"{spec.expected_start} 00:00:00"))
    since = F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), F.col("time"))
    stretches = times.groupBy((since - F.pmod(since, F.lit(max(allowed, 1)))).alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy(F.lit(1)).orderBy("first"))
    gaps = stretches.select(F.col("last").alias("gap_start"), following.alias("gap_end"))
    end = F.coalesce("gap_end", ts_literal(as_of))
    return gaps.where(F.timestamp_diff("MICROSECOND", F.col("gap_start"), end) > allowed).select(
        "gap_start", "gap_end", minutes_between(F.col("gap_start"), end).alias("gap_minutes")
    )


def violations_by_day(typed: DataFrame, time: Column, rules: Sequence[Rule]) -> list[DataFrame]:
    """(rule_id, table_name, day, row_count, violation_count) of predicate rules on one table.

    All rules share one scan. If it fails, it is repeated with half of the
    rules each time, until the rule that cannot be evaluated stands alone and
    is left out.
    """
    if not rules:
        return []
    try:
        days = typed.groupBy(F.to_date(time).alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.expr(rule.predicate)).alias(f"rule_{i}") for i, rule in enumerate(rules)],
        )
        counts = [
            F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.table_name).alias("table_name"), F.col(f"rule_{i}").alias("n"))
            for i, r in enumerate(rules)
        ]
        # Evaluated here, so that a failing rule shows now and not in the caller's query.
        days = checkpoint(days.select("day", "row_count", F.inline(F.array(*counts))))
    except Exception:
        if len(rules) == 1:
            return []
        middle = len(rules) // 2
        return violations_by_day(typed, time, rules[:middle]) + violations_by_day(typed, time, rules[middle:])
    return [days.select("rule_id", "table_name", "day", "row_count", F.col("n").alias("violation_count"))]
