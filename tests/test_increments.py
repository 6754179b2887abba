"""Results kept per file equal those of whole tables, and unchanged files are not read again."""

import os
import time

import pytest

from sieve.operators import increments
from sieve.operators.increments import FileResults
from sieve.operators.rules import Rule, evaluate_rules
from sieve.operators.scan import LAST_UPDATED, ROWS, Measure
from pyspark.sql import functions as F


def _write(spark, folder, name, low, high):
    """One Parquet file with the numbers from ``low`` to ``high``, as a loader would put it in place."""
    made = os.path.join(folder, f"_{name}-{time.time_ns()}")
    spark.range(low, high).withColumn("at", F.timestamp_seconds("id").cast("timestamp_ntz")).coalesce(1).write.parquet(made)
    part = next(f for f in os.listdir(made) if f.startswith("part-"))
    os.replace(os.path.join(made, part), os.path.join(folder, f"{name}.parquet"))


def _rule(rule_id, predicate):
    return Rule(rule_id, rule_id, "things", None, "high", predicate)


@pytest.fixture
def reads(monkeypatch):
    """The scans made: how many measures on how many files."""
    seen = []
    scanned = FileResults._scanned

    def spy(self, rows, files, measures, errors):
        seen.append((len(measures), files.count()))
        return scanned(self, rows, files, measures, errors)

    monkeypatch.setattr(increments.FileResults, "_scanned", spy)
    return seen


def test_only_new_and_changed_files_and_rules_are_read(spark, scratch, reads):
    folder = os.path.join(scratch, "things of today")
    os.makedirs(folder)
    rules = [_rule("even", "id % 2 = 0"), _rule("big", "id > 15")]

    def run(rules, reading="plain"):
        df = spark.read.parquet(folder)
        extra = [Measure("things", ROWS, "", F.count("*")), Measure("things", LAST_UPDATED, "at", F.max("at"))]
        kept = FileResults(spark, os.path.join(scratch, "state"), {"things": reading})
        results = [evaluate_rules(spark, {"things": df}, rules, extra, measure=m) for m in (kept.measure, increments.measure_tables)]
        assert results[0] == results[1]
        done = sorted(reads)
        reads.clear()
        return done

    for name, low in (("a", 0), ("b", 10), ("c", 20)):
        _write(spark, folder, name, low, low + 10)
    assert run(rules) == [(4, 3)]
    assert run(rules) == []
    _write(spark, folder, "d", 30, 35)
    _write(spark, folder, "b", 10, 19)
    os.replace(os.path.join(folder, "c.parquet"), os.path.join(scratch, "moved away"))
    assert run(rules) == [(4, 2)]
    assert run([rules[0], _rule("big", "id > 16"), _rule("renamed", "id > 15")]) == [(1, 3)]
    # A file without rows is read once.
    _write(spark, folder, "e", 0, 0)
    assert run(rules) == [(4, 1)] and run(rules) == []
    assert run(rules, "other types") == [(4, 4)]


def test_a_broken_rule_hides_no_other(spark, scratch, reads):
    folder = os.path.join(scratch, "things")
    os.makedirs(folder)
    _write(spark, folder, "a", 0, 10)
    rules = [_rule("a", "id < 3"), _rule("bad", "1 / (id - id) > 0"), _rule("b", "id > 7")]
    kept = FileResults(spark, os.path.join(scratch, "state"))
    for _ in range(2):
        results, _ = evaluate_rules(spark, {"things": spark.read.parquet(folder)}, rules, measure=kept.measure)
        assert {k: r.violation_count for k, r in results.items()} == {"a": 3, "bad": None, "b": 2}
        assert results["bad"].error
    # The second run tries only the rule that failed.
    assert reads[-1] == (1, 1) and reads.count((3, 1)) == 1


def test_tables_without_files(spark, scratch):
    kept = FileResults(spark, scratch)
    results, _ = evaluate_rules(spark, {"things": spark.range(5)}, [_rule("a", "id < 3")], measure=kept.measure)
    assert results["a"].violation_count == 3
