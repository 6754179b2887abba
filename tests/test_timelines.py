"""Gaps in the data, violations by day, shared columns, rule previews and alerts on checks."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sieve.config import FreshnessSpec
from sieve.operators.logs import COMPLETENESS_LOG, FRESHNESS_LOG, OUTBOX, SCHEMAS, LogStore
from sieve.operators.references import shared_columns
from sieve.operators.rules import ERROR, Rule
from sieve.operators.timelines import time_gaps, violations_by_day
from sieve.plans import rules, timelines
from sieve.plans.incident_alerts import record_and_announce
from sieve.plans.rule_preview import preview_changes
from sieve.plans.settings import Settings
from tests.conftest import data_dir

RULE_COLUMNS = "rule_id string, rule_name string, table_name string, rule_sql string, severity string, predicate string"


def test_gaps_are_longer_than_the_service_level(spark):
    times = ["2024-01-01 00:00:00", "2024-01-01 01:00:00", "2024-01-01 02:00:00.000001", "2024-01-01 02:00:00.000001", "soon", None]
    early_and_late = ["2023-12-31 23:59:59", "2024-01-01 05:00:01"]
    rows = spark.createDataFrame([(t,) for t in times + early_and_late], "t string")
    found = time_gaps(rows, FreshnessSpec("x", "t", 60, "2024-01-01"), "2024-01-01 05:00:00").collect()
    hour = dt.datetime(2024, 1, 1)
    second = hour + dt.timedelta(hours=2, microseconds=1)
    assert sorted((r.gap_start, r.gap_end) for r in found if r.gap_end) == [(hour + dt.timedelta(hours=1), second)]
    assert [r.gap_start for r in found if r.gap_end is None] == [second]
    assert time_gaps(rows.limit(0), FreshnessSpec("x", "t", 60, None), "2024-01-01 05:00:00").count() == 0


def test_days_add_up_to_the_rule_suite(spark):
    folder = data_dir("sf0.001")
    total, rows = Counter(), Counter()
    for r in timelines.violations_by_data_day(spark, folder).collect():
        total[r.rule_id] += r.violation_count
        rows[r.rule_id] += r.row_count
    suite = {r.rule_id: r for r in rules.rule_suite(spark, folder).collect()}
    assert total and all(suite[i].violation_count == n for i, n in total.items())
    for rule_id, n in rows.items():
        assert n == spark.read.parquet(f"{folder}/{suite[rule_id].table_name}.parquet").count()


def test_a_rule_that_fails_while_running_hides_no_other(spark):
    df = spark.createDataFrame([("2024-01-01", 0), ("2024-01-01", 2), (None, 3)], "day string, n int")
    kept = [Rule("good", None, "t", None, None, "n > 1"), Rule("broken", None, "t", None, None, "raise_error('x') IS NULL")]
    found = [tuple(r) for part in violations_by_day(df, df["day"], kept) for r in part.collect()]
    assert sorted(found, key=str) == [("good", "t", None, 1, 1), ("good", "t", dt.date(2024, 1, 1), 2, 1)]
    assert {r[0] for r in found} == {"good"}


def test_shared_columns_equal_a_plain_count(spark):
    tables = {
        "a": (["k", "v"], [("1", "x"), ("1", None), ("2", "X"), ("é", "1"), (None, "x ")]),
        "b": (["k", "w.x"], [("1", "x"), ("1.0", "x"), ("3", "é")]),
        "empty": (["k"], []),
    }
    frames = {
        t: spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)) for t, (columns, rows) in tables.items()
    }
    values = defaultdict(Counter)
    for t, (columns, rows) in tables.items():
        for row in rows:
            for c, v in zip(columns, row):
                if v is not None:
                    values[t, c][v] += 1
    want = {
        (*a, *b, len(x), len(x.keys() & y.keys()), sum(n for v, n in x.items() if v not in y))
        for a, x in values.items() for b, y in values.items() if a[0] != b[0] and x.keys() & y.keys()
    }
    assert {tuple(r) for r in shared_columns(frames).collect()} == want


def test_preview_compares_both_versions(spark):
    table = spark.createDataFrame([(i,) for i in range(10)], "n int")
    settings = Settings({"t": {}}, {}, (), (), {}, ())
    old = [("A", "a", "t", None, "low", "n < 4 -- few"), ("B", "b", "t", None, "high", "n > 5"), ("C", "c", "t", "SELECT 3", "high", None)]
    new = [("A", "a", "t", None, "high", "n BETWEEN 2 AND 8"), ("B", "b", "t", None, "high", "no_such > 5"),
           ("C", "c", "t", None, "High", "n = 0"), ("D", "d", "t", "SELECT count(*) FROM t", "critical", None)]
    found = preview_changes(spark, {"t": table}, spark.createDataFrame(old, RULE_COLUMNS), spark.createDataFrame(new, RULE_COLUMNS), settings)
    assert [tuple(r) for r in found.orderBy("rule_id").collect()] == [
        ("A", "replaced", 4, "FAIL", 7, "FAIL", False, True, 2, 5),
        ("B", "replaced", 4, "FAIL", None, ERROR, True, False, None, None),
        ("C", "replaced", 3, "FAIL", 1, "FAIL", True, False, None, None),
        ("D", "new", None, None, 10, "FAIL", False, True, None, None),
    ]


def _results(spark, run, hour, fresh, complete):
    # Made-up check results for these tests.
    time = dt.datetime(2024, 5, 1, hour)
    return {
        FRESHNESS_LOG: spark.createDataFrame([(run, "t", "c", None, time, fresh, 5.0, time.date())], SCHEMAS[FRESHNESS_LOG]),
        COMPLETENESS_LOG: spark.createDataFrame([(run, "t", 1, 2, time, complete, time.date())], SCHEMAS[COMPLETENESS_LOG]),
    }, run, f"{time:%Y-%m-%d %H:%M:%S}"


def test_a_lasting_failure_is_announced_once_and_a_failed_notice_stays_due(spark, scratch, monkeypatch):
    store = LogStore(spark, scratch)

    def run(*args):
        found = record_and_announce(store, *_results(spark, *args)).collect()
        return {r.check_kind: (r.event, r.failing_since and r.failing_since.hour) for r in found}

    append = LogStore.append

    def broken(self, name, rows):
        if name == OUTBOX:
            raise OSError("outbox is away")
        return append(self, name, rows)

    with monkeypatch.context() as patch:
        patch.setattr(LogStore, "append", broken)
        with pytest.raises(OSError):
            run("r1", 1, "FAIL", "PASS")
    assert store.read(OUTBOX).count() == 0
    assert run("r2", 2, "FAIL", "FAIL") == {"freshness": (None, 1), "completeness": ("FAILED", 2)}
    assert run("r2", 2, "FAIL", "FAIL") == {"freshness": (None, 1), "completeness": ("FAILED", 2)}
    assert store.read(OUTBOX).count() == 2
    assert run("r3", 3, "SKIPPED", "FAIL") == {"freshness": ("RECOVERED", 1), "completeness": (None, 2)}
    assert run("r4", 4, "PASS", "FAIL") == {"freshness": (None, None), "completeness": (None, 2)}
    assert sorted(r.message.split(":")[0] for r in store.read(OUTBOX).collect()) == ["FAILED", "FAILED", "RECOVERED"]
