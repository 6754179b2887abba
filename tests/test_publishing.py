"""Configured runs, column profiles and the publishing gate on the small tables and the odd-rows copy."""

import json

import pytest

from sieve.plans import publishing, runs
from sieve.plans.settings import SHIPPED_SETTINGS, load_settings
from sieve.sources.staging import StagingArea
from sieve.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import duck_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gate_holds_back_exactly_the_counted_rows(spark, scratch, scale):
    folder = data_dir(scale)
    held = publishing.quality_gate(spark, folder, scratch).collect()
    counts = {}
    for row in held:
        for rule in row.rule_ids.split(","):
            counts[rule] = counts.get(rule, 0) + 1
        assert row.rule_ids.split(",") == sorted(row.rule_ids.split(","))
    rules = {r.rule_id: r for r in runs.configured_quality_run(spark, folder).collect()}
    assert all(rules[rule].violation_count == n for rule, n in counts.items())
    assert {"R012", "R015", "R017"} <= {i for i, r in rules.items() if r.status != "ERROR"}

    tables = load_settings(spark).read(spark, folder)
    for name in ("customer_transactions", "leads_closed"):
        parts = [StagingArea(spark, f"{scratch}/{part}").read(name) for part in ("published", "held_back")]
        together = parts[0].union(parts[1].drop("rule_ids"))
        assert sorted(map(str, together.collect())) == sorted(map(str, tables[name].collect()))


def test_profile_counts_match_sql(spark):
    folder = data_dir("odd")
    rows = {(r.table_name, r.column_name): r for r in publishing.source_profile(spark, folder).collect()}
    assert len(rows) == 74
    for table, source, column in (("products", "products", "product_category_name"), ("customers", "shop_customers", "customer_city")):
        _, [want] = duck_rows(
            folder,
            f"SELECT count(*), count(*) - count(v), count(DISTINCT v), min(v), max(v) FROM (SELECT nullif({column}, '') AS v FROM {source})",
        )
        got = rows[table, column]
        assert (got.row_count, got.null_count, got.min_value, got.max_value) == (want[0], want[1], want[3], want[4])
        assert abs(got.distinct_count - want[2]) <= 0.05 * want[2] + 1
        assert got.min_number is None
    assert rows["order_items", "price"].max_number is not None


def test_a_table_added_to_the_settings_file_is_checked(spark, scratch):
    with open(SHIPPED_SETTINGS, encoding="utf-8") as handle:
        settings = json.load(handle)
    settings["tables"] = {"buyers": {"from": "shop_customers"}}
    settings["completeness"] = [{"table": "buyers", "min_rows": 1}]
    path = f"{scratch}/settings.json"
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(settings, handle)
    runs.configured_quality_run(spark, data_dir("sf0.001"), path, state_dir=f"{scratch}/state")
    log = read_table(spark, f"{scratch}/state", "dq_completeness_log")
    assert [(r.table_name, r.status) for r in log.collect()] == [("buyers", "PASS")]


def test_rule_errors_are_appended_once(spark, scratch):
    folder = data_dir("sf0.001")
    before = read_table(spark, folder, "dq_rule_errors").count()
    first = runs.rule_error_log(spark, folder, state_dir=scratch).count()
    assert first > before
    assert runs.rule_error_log(spark, folder, state_dir=scratch).count() == first
