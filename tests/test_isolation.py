"""Broken rules, leftover views and repeated digests never hide anything else."""

import os

import pytest

from sieve.functions.times import parse_timestamp
from sieve.operators import logs, scan
from sieve.operators import rules as rules_module
from sieve.operators.rules import Rule, evaluate_rules
from sieve.plans.runs import send_alerts
from sieve.streaming.jobs import transaction_freshness


def _rule(rule_id, predicate=None, sql=None, table="things"):
    return Rule(rule_id, rule_id, table, sql, "high", predicate)


@pytest.mark.parametrize("broken", ["COUNT(*) > 0", "rand() < 2", "row_number() OVER (ORDER BY n) > 1", "1 / (n - n) > 0", "nope = 1"])
def test_a_broken_predicate_leaves_the_others_counted(spark, broken):
    things = {"things": spark.range(10).withColumnRenamed("id", "n")}
    rules = [_rule("a", "n < 3"), _rule("b", broken), _rule("c", "n >= 9")]
    results, _ = evaluate_rules(spark, things, rules)
    assert {k: (r.status, r.violation_count) for k, r in results.items()} == {
        "a": ("FAIL", 3), "b": ("ERROR", None), "c": ("FAIL", 1),
    }


def test_tables_of_an_earlier_run_are_gone(spark):
    query = _rule("q", sql="SELECT count(*) FROM things")
    first, _ = evaluate_rules(spark, {"things": spark.range(7)}, [query])
    second, _ = evaluate_rules(spark, {"others": spark.range(7)}, [query])
    assert first["q"].violation_count == 7
    assert second["q"].status == "ERROR"


def test_leap_second_text_is_no_time(spark):
    texts = spark.createDataFrame([("2024-12-31 23:59:60",), ("2024-12-31 23:59:59",)], "t string")
    assert [r[0] is None for r in texts.select(parse_timestamp("t")).collect()] == [True, False]


def test_two_digests_of_one_time_both_arrive(spark, scratch):
    store, as_of = logs.LogStore(spark, scratch), "2024-12-31 12:00:00"
    row = "SELECT '{0}' run_id, 'R1' rule_id, 'x' rule_name, 't' table_name, 'q' rule_sql, 'high' severity, {1}L violation_count, timestamp_ntz'2024-12-31 11:00:00' check_time, false alert_sent, date'2024-12-31' check_date"
    for run, count in (("one", 5), ("two", 6)):
        store.append(logs.VIOLATIONS_LOG, spark.sql(row.format(run, count)))
        assert send_alerts(store, as_of).count() == 1
    assert store.read(logs.OUTBOX).count() == 2
    assert logs.violation_log(spark, scratch).where("NOT alert_sent").isEmpty()


def test_streams_a_table_of_many_files(spark, scratch):
    rows = spark.range(20).selectExpr("cast(id AS string) transaction_id", "'2024-12-31 10:00:00' transaction_date")
    rows.repartition(4).write.parquet(os.path.join(scratch, "customer_transactions.parquet"))
    found = transaction_freshness(spark, scratch, as_of="2024-12-31 10:30:00").first()
    assert found.delay_minutes == 30


def test_the_callers_views_come_back(spark):
    spark.range(3).createOrReplaceTempView("things")
    results, _ = evaluate_rules(spark, {"things": spark.range(7), "more": spark.range(2)}, [
        _rule("q", sql="SELECT count(*) FROM things"), _rule("p", "id > (SELECT max(id) FROM more)"),
    ])
    assert (results["q"].violation_count, results["p"].violation_count) == (7, 5)
    assert spark.table("things").count() == 3 and not spark.catalog.tableExists("more")
    spark.catalog.dropTempView("things")


def test_query_rules_of_one_table_share_a_scan(spark, scratch):
    spark.range(9).write.parquet(os.path.join(scratch, "things"))
    things = spark.read.parquet(os.path.join(scratch, "things"))
    with rules_module.table_views(spark, {"things": things}):
        queries = ["SELECT count(*) - count(DISTINCT id) FROM things", "SELECT sum(id) FROM things", "SELECT max(id), 1 FROM things"]
        frames = [rules_module._query_frame(spark, _rule(q, sql=q)) for q in queries]
        plan = spark.range(1).select(*[f.scalar() for f in frames])
        assert [cell["count"] for cell in plan.collect()[0]] == [0, 36, 8]
        # The first subquery computes all three cells.
        assert "ReusedSubquery" in plan._jdf.queryExecution().executedPlan().toString()


def test_a_rule_known_to_fail_is_not_searched_for(spark, monkeypatch):
    tried = []
    monkeypatch.setattr(scan, "_long_form", lambda df, ms, form=scan._long_form: tried.append(len(ms)) or form(df, ms))
    rules = [_rule(f"r{i}", f"n > {i}") for i in range(8)] + [_rule("bad", "1 / (n - n) > 0")]
    things = {"things": spark.range(10).withColumnRenamed("id", "n")}
    first, _ = evaluate_rules(spark, things, rules)
    assert len(tried) > 3 and first["bad"].status == "ERROR"
    tried.clear()
    second, _ = evaluate_rules(spark, things, rules, suspects={"bad"})
    assert sorted(tried) == [1, 8]
    assert {k: r.violation_count for k, r in first.items()} == {k: r.violation_count for k, r in second.items()}
