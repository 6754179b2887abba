"""Streaming monitors equal the batch results however the input is split or restarted."""

import os

import pytest
from pyspark.sql import functions as F

from sieve.operators.rulepack import COALESCED_AMOUNT_RULE, SHIPPED_RULES
from sieve.operators.rules import count_where
from sieve.operators.typing import typed_view
from sieve.streaming import monitors

TABLE = "customer_transactions"


def _input(spark):
    # Made-up transactions for this test, with null words, bad numbers and bad dates.
    rows = []
    for i in range(300):
        amount = ["12.5", "-3", "NA", "abc", "0", None][i % 6]
        cust = None if i % 7 == 0 else ("NA" if i % 11 == 0 else f"C{i}")
        when = ["2024-05-01 10:00:00", "2024-05-02", None, "2024-12-31 23:59:59.5"][i % 4]
        rows.append((str(i), cust, when, amount))
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date string, amount string")


def _counts(spark, folder, schema, rules, state):
    stream = monitors.source_stream(spark, folder, schema, files_per_batch=1)
    found = monitors.count_rules(stream, spark.read.schema(schema).parquet(folder), TABLE, rules, state)
    return {r.rule_id: r.violation_count for r in found.collect()}


def _batch_counts(spark, folder, rules):
    everything = typed_view(spark.read.parquet(folder), TABLE)
    return {r.rule_id: count_where(everything, r.predicate).first()[0] for r in rules}


def test_rule_counts_survive_restarts(spark, scratch, monkeypatch):
    data = _input(spark)
    folder, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    for part in range(4):
        data.where(F.col("transaction_id").cast("int") % 4 == part).coalesce(1).write.mode("append").parquet(folder)
    rules = [r for r in SHIPPED_RULES if r.table_name == TABLE] + [COALESCED_AMOUNT_RULE]
    done = []

    def stops_in_the_third_batch(*args, count=monitors._counts_per_file):
        done.append(1)
        if len(done) == 3:
            raise RuntimeError("stopped")
        return count(*args)

    with monkeypatch.context() as stopping:
        stopping.setattr(monitors, "_counts_per_file", stops_in_the_third_batch)
        with pytest.raises(Exception, match="stopped"):
            _counts(spark, folder, data.schema, rules, state)
    # More data arrives while stopped; the restarted query continues from its checkpoint.
    data.limit(30).coalesce(1).write.mode("append").parquet(folder)
    got = _counts(spark, folder, data.schema, rules, state)
    assert got == _batch_counts(spark, folder, rules) and got["R001"] > 0


def test_rules_added_and_old_files_between_restarts(spark, scratch):
    data = _input(spark)
    folder, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    rules = [r for r in SHIPPED_RULES if r.table_name == TABLE]
    data.coalesce(1).write.parquet(folder)
    assert _counts(spark, folder, data.schema, rules[:1], state) == _batch_counts(spark, folder, rules[:1])
    data.limit(40).coalesce(1).write.mode("append").parquet(folder)
    newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime)
    os.utime(newest, (1_600_000_000, 1_600_000_000))
    assert _counts(spark, folder, data.schema, rules, state) == _batch_counts(spark, folder, rules)


def test_streamed_freshness_equals_batch(spark, scratch):
    from sieve.config import FRESHNESS_SPECS
    from sieve.plans.checks import run_checks
    data = _input(spark)
    folder = os.path.join(scratch, "incoming")
    data.repartition(3).write.parquet(folder)
    spec = next(s for s in FRESHNESS_SPECS if s.table == TABLE)
    monitors.run_to_completion(
        monitors.latest_time_stream(monitors.source_stream(spark, folder, data.schema, files_per_batch=1), TABLE, spec.column),
        os.path.join(scratch, "ckpt"), os.path.join(scratch, "result"),
    )
    streamed = monitors.freshness_from_latest(monitors.latest_result(spark, os.path.join(scratch, "result")), spec).first()
    batch = run_checks(spark, {TABLE: data}, freshness_specs=[spec], completeness_specs=(), count_rows=False,
                       count_cast_failures=False).freshness.first()
    assert (streamed.last_updated, streamed.delay_minutes, streamed.status) == (
        batch.last_updated, batch.delay_minutes, batch.status)
