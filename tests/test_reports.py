"""Dashboard queries: look-back bounds, exact percentages, empty logs, tie-breaks."""

import datetime as dt

from sieve.operators import reports
from sieve.operators.logs import SCHEMAS, VIOLATIONS_LOG

AS_OF = "2025-01-01 00:00:00"


def _violations(spark, rows):
    # Made-up violation log rows for these tests.
    full = [
        ("run", f"R{i}", name, table, None, sev, count, t, sent, t.date())
        for i, (name, table, sev, count, t, sent) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMAS[VIOLATIONS_LOG])


def test_lookback_bound_is_inclusive_and_open_above(spark):
    rows = [
        ("a", "t", "high", 1, dt.datetime(2024, 12, 25), False),
        ("b", "t", "high", 2, dt.datetime(2024, 12, 24, 23, 59, 59, 999999), False),
        ("c", "t", "high", 4, dt.datetime(2025, 3, 1), False),
    ]
    kept = reports.lookback_filter(_violations(spark, rows), AS_OF, 7)
    assert sorted(r.rule_name for r in kept.collect()) == ["a", "c"]
    trend = reports.violation_trend(_violations(spark, rows), AS_OF)
    assert [r.total_violations for r in trend.collect()] == [2, 1, 4]


def test_pass_rate_rounds_exactly(spark):
    log = spark.createDataFrame(
        [("PASS", dt.datetime(2024, 12, 30), dt.date(2024, 12, 30)),
         ("FAIL", dt.datetime(2024, 12, 30), dt.date(2024, 12, 30)),
         ("SKIPPED", dt.datetime(2024, 12, 30), dt.date(2024, 12, 30))],
        "status string, check_time timestamp_ntz, check_date date",
    )
    assert reports.freshness_pass_rate(log, AS_OF).first()[0] == 33.33
    many = spark.range(20000).selectExpr(
        "IF(id < 201, 'PASS', 'FAIL') AS status", "TIMESTAMP_NTZ '2024-12-30 00:00:00' AS check_time",
        "DATE '2024-12-30' AS check_date",
    )
    assert reports.freshness_pass_rate(many, AS_OF).first()[0] == 1.01


def test_empty_logs(spark):
    empty = spark.createDataFrame([], SCHEMAS[VIOLATIONS_LOG])
    assert reports.high_severity_total(empty, AS_OF).first()[0] is None
    assert reports.top_violated_rules(empty, AS_OF).count() == 0
    fresh = spark.createDataFrame(
        [], "table_name string, status string, check_time timestamp_ntz, check_date date"
    )
    assert reports.tables_monitored(fresh).first()[0] == 0
    assert reports.freshness_pass_rate(fresh, AS_OF).first()[0] is None


def test_top_k_tie_break_and_latest_per_table(spark):
    t = dt.datetime(2024, 12, 30)
    rows = [(f"rule {i:02d}", "t", "low", 5, t, False) for i in range(12)] + [(None, "t", "low", 5, t, False)]
    top = reports.top_violated_rules(_violations(spark, rows), AS_OF).collect()
    assert [r.rule_name for r in top] == [None] + [f"rule {i:02d}" for i in range(9)]
    log = spark.createDataFrame(
        [("t", 5, 10, t, "PASS"), ("t", 7, 10, t, "FAIL"), ("t", 7, 10, t, "PASS"), ("u", 1, 1, t, "PASS")],
        "table_name string, row_count bigint, expected_min_rows bigint, check_time timestamp_ntz, status string",
    )
    latest = {r.table_name: (r.row_count, r.status) for r in reports.latest_completeness(log).collect()}
    assert latest == {"t": (7, "FAIL"), "u": (1, "PASS")}


def test_lookback_prunes_day_partitions_of_a_stored_log(spark, scratch):
    from sieve.operators.logs import LogStore

    store = LogStore(spark, scratch)
    rows = [
        ("old", "t", "high", 1, dt.datetime(2024, 11, 1, 5), False),
        ("new", "t", "high", 2, dt.datetime(2024, 12, 30, 5), False),
    ]
    store.append(VIOLATIONS_LOG, _violations(spark, rows))
    recent = reports.lookback_filter(store.read(VIOLATIONS_LOG), AS_OF, 7)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(check_date" in plan and ">= 2024-12-24" in plan
    assert [r.rule_name for r in recent.collect()] == ["new"]
