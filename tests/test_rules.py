"""Rule evaluation: predicate boundaries, isolation of broken rules, fusion and plans."""

from pyspark.sql import functions as F

from sieve.operators.integrity import orphan_count, surplus_count
from sieve.operators.rulepack import SHIPPED_RULES, shipped_rule
from sieve.operators.rules import ERROR, FAIL, PASS, Rule, count_where, evaluate_query_rules, evaluate_rules, table_views
from sieve.operators.typing import typed_view
from sieve.plans.checks import run_checks


def _count(spark, table, rule_id, rows, schema):
    df = typed_view(spark.createDataFrame(rows, schema), table)
    return count_where(df, shipped_rule(rule_id).predicate).first()[0]


def test_review_score_bounds(spark):
    rows = [(v,) for v in ["0", "1", "4.5", "5", "6", None, " 4", "five", "5.0", "-1", "10"]]
    assert _count(spark, "order_reviews", "R004", rows, "review_score string") == 4


def test_text_order_rule(spark):
    rows = [
        ("2024-01-02 00:00:00", "2024-01-01 00:00:00"),
        ("2024-01-02 00:00:00", "2024-01-02 00:00:00"),
        ("2024-01-02 00:00:00", "2024-01-03 00:00:00"),
        ("2024-01-02 00:00:00", None),
    ]
    schema = "order_purchase_timestamp string, order_delivered_customer_date string"
    assert _count(spark, "shop_orders", "R007", rows, schema) == 1


def test_lower_bound_rules(spark):
    values = [("-1",), ("0",), ("1",), (None,)]
    assert _count(spark, "customer_transactions", "R002", values, "amount string") == 1
    assert _count(spark, "products", "R008", values, "product_weight_g string") == 2
    assert _count(spark, "order_items", "R013", values, "price string") == 3
    assert _count(spark, "order_payments", "R014", values, "payment_value string") == 2
    assert _count(spark, "leads_closed", "R017", values, "declared_monthly_revenue string") == 2


def test_any_null_counts_a_row_once(spark):
    rows = [(None, "x"), ("x", None), (None, None), ("x", "x")]
    assert _count(spark, "sellers", "R011", rows, "seller_city string, seller_state string") == 3


def test_csv_null_words_count_as_missing_only_for_csv_tables(spark):
    rows = [("NA",), ("",), (" ",), (None,), ("C1",)]
    assert _count(spark, "customer_transactions", "R001", rows, "customer_id string") == 3
    rows = [("NA",), ("",), (None,)]
    assert _count(spark, "order_reviews", "R005", rows, "review_creation_date string") == 2


def _broken_rules():
    # Invented rules for this test: each is broken in a different way.
    return [
        Rule("B1", "bad syntax", "t", "SELEC COUNT(*) FRM t", "low"),
        Rule("B2", "unknown column", "t", "SELECT COUNT(*) FROM t WHERE nope IS NULL", "low"),
        Rule("B3", "division by zero", "t", "SELECT COUNT(*) DIV 0 FROM t", "low"),
        Rule("B4", "no row", "t", "SELECT 1 FROM t WHERE 1 = 0", "low"),
        Rule("B5", "null result", "t", "SELECT MAX(CAST(NULL AS BIGINT)) FROM t", "low"),
        Rule("B6", "not a query", "t", "DROP TABLE IF EXISTS t", "low"),
        Rule("B7", "unknown predicate column", "t", None, "low", "nope > 1"),
        Rule("B8", "missing table", "absent", None, "low", "x IS NULL"),
        Rule("B9", "runtime predicate failure", "t", None, "low", "CAST(v AS INT) DIV 0 > 1"),
        Rule("G1", "good query", "t", "SELECT COUNT(*) FROM t WHERE v IS NULL", "high"),
        Rule("G2", "good predicate", "t", None, "high", "v IS NULL"),
        Rule("G3", "passing predicate", "t", None, "low", "v = 'zzz'"),
    ]


def test_broken_rules_are_errors_and_never_hide_good_ones(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "v string")
    results, _ = evaluate_rules(spark, {"t": df}, _broken_rules())
    status = {k: v.status for k, v in results.items()}
    assert all(status[f"B{i}"] == ERROR for i in range(1, 10))
    assert all(results[f"B{i}"].error for i in range(1, 10))
    assert status["G1"] == FAIL and results["G1"].violation_count == 2
    assert status["G2"] == FAIL and results["G2"].violation_count == 2
    assert status["G3"] == PASS and results["G3"].violation_count == 0
    # The statement that is not a query never ran: the view is still there, until the evaluation takes it back.
    with table_views(spark, {"t": df}):
        again = evaluate_query_rules(spark, [rule for rule in _broken_rules() if rule.predicate is None])
        assert again["B6"].status == ERROR
        assert spark.table("t").count() == 3


def test_query_rules_report_why_they_have_no_count(spark):
    spark.createDataFrame([("a",), (None,)], "v string").createOrReplaceTempView("t")
    # Invented rules for this test: each answers its query in a different shape.
    rules = [
        Rule("Q1", "no row", "t", "SELECT 1 FROM t WHERE 1 = 0", "low"),
        Rule("Q2", "null count", "t", "SELECT MAX(CAST(NULL AS BIGINT)) FROM t", "low"),
        Rule("Q3", "non-numeric count", "t", "SELECT 'many' FROM t LIMIT 1", "low"),
        Rule("Q4", "count as text", "t", "SELECT CAST(COUNT(*) AS STRING), 'extra' FROM t", "low"),
        Rule("Q5", "not a query", "t", "DELETE FROM t", "low"),
        Rule("Q6", "trailing semicolon", "t", "SELECT COUNT(*) FROM t WHERE v IS NULL;", "low"),
    ]
    results = evaluate_query_rules(spark, rules)
    assert results["Q1"].error == "query returned no row"
    assert results["Q2"].error == "query returned a null or non-numeric count"
    assert results["Q3"].error == "query returned a null or non-numeric count"
    assert results["Q4"].status == FAIL and results["Q4"].violation_count == 2
    assert results["Q5"].status == ERROR and "not a query" in results["Q5"].error
    assert results["Q6"].status == FAIL and results["Q6"].violation_count == 1


def test_fused_counts_equal_one_by_one_counts(spark):
    rows = [(str(i), str(i % 7 - 2) if i % 5 else None, None if i % 11 == 0 else "2024-01-01 00:00:00")
            for i in range(200)]
    raw = spark.createDataFrame(rows, "customer_id string, amount string, transaction_date string")
    rules = [r for r in SHIPPED_RULES if r.table_name == "customer_transactions"]
    fused, _ = evaluate_rules(spark, {"customer_transactions": typed_view(raw, "customer_transactions")}, rules)
    for rule in rules:
        alone = count_where(typed_view(raw, "customer_transactions"), rule.predicate).first()[0]
        assert fused[rule.rule_id].violation_count == alone
    shuffled = raw.repartition(7)
    again, _ = evaluate_rules(spark, {"customer_transactions": typed_view(shuffled, "customer_transactions")}, rules)
    assert {k: v.violation_count for k, v in again.items()} == {k: v.violation_count for k, v in fused.items()}


def test_one_scan_per_table_for_all_its_measures(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.createDataFrame([("1", "a"), (None, "b")], "amount string, customer_id string").write.parquet(path)
    raw = {"customer_transactions": spark.read.parquet(path)}
    rules = [r for r in SHIPPED_RULES if r.table_name == "customer_transactions"]
    from sieve.operators.observability import row_count_measure
    from sieve.operators.scan import _long_form
    from sieve.operators.typing import scan_view
    scan = scan_view(raw["customer_transactions"], "customer_transactions")
    measures = [row_count_measure("customer_transactions")]
    from sieve.operators.rules import predicate_measure
    measures += [predicate_measure(r, scan)[0] for r in rules if r.rule_id != "R003"]
    plan = _long_form(scan, measures)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_uniqueness_and_orphans_with_nulls_and_hot_keys(spark):
    rows = [("k1",)] * 50 + [("k2",), ("k2",), (None,), (None,)]
    df = spark.createDataFrame(rows, "id string")
    assert surplus_count(df, ["id"]).first()[0] == 54 - 2
    parent = spark.createDataFrame([("k1",), ("k1",), (None,)], "id string")
    assert orphan_count(df, parent, "id").first()[0] == 4
    empty_parent = spark.createDataFrame([], "id string")
    assert orphan_count(df, empty_parent, "id").first()[0] == 54


def test_run_checks_reports_cast_failures_per_column(spark):
    raw = spark.createDataFrame([("1", "x"), ("abc", "2"), (None, "")], "price string, freight_value string")
    out = run_checks(spark, {"order_items": raw}, freshness_specs=(), completeness_specs=())
    got = {(r.column_name, r.bad_count) for r in out.cast_failures.collect()}
    assert got == {("price", 1), ("freight_value", 1)}


def test_referential_count_aggregates_the_child_before_joining(spark):
    child = spark.createDataFrame([("k1",), ("k1",), ("k2",), (None,)], "id string")
    parent = spark.createDataFrame([("k1",)], "id string")
    plan = orphan_count(child, parent, "id")._jdf.queryExecution().optimizedPlan().toString()
    # The join sits above the child's per-key aggregate, never below it.
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [_k" in plan[join_at:]
    assert "LeftAnti" not in plan
    assert orphan_count(child, parent, "id").first()[0] == 2
