"""Replay-safe log appends and the alert cycle: digest, outbox, delivery, acknowledgement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sieve.operators.logs import ACKS_LOG, OUTBOX, SCHEMAS, VIOLATIONS_LOG, LogStore
from sieve.plans.runs import send_alerts

AS_OF = "2025-01-01 00:00:00"


def _rows(spark, items, run="run-a"):
    t = dt.datetime(2024, 12, 31, 12)
    full = [(run, rid, name, table, None, sev, n, t, sent, t.date()) for rid, name, table, sev, n, sent in items]
    return spark.createDataFrame(full, SCHEMAS[VIOLATIONS_LOG])


# Invented violations for these tests.
ITEMS = [
    ("R1", "crit rule", "orders", "critical", 3, False),
    ("R2", "high rule", "orders", "high", 5, False),
    ("R3", "upper rule", "orders", "HIGH", 7, False),
    ("R4", "medium rule", "orders", "medium", 9, False),
    ("R5", None, "items", "high", 11, False),
    ("R6", "sent rule", "items", "high", 13, True),
]


def test_append_twice_equals_append_once(spark, scratch):
    store = LogStore(spark, scratch)
    assert store.append(VIOLATIONS_LOG, _rows(spark, ITEMS)) == 6
    assert store.append(VIOLATIONS_LOG, _rows(spark, ITEMS)) == 0
    assert store.read(VIOLATIONS_LOG).count() == 6
    history = LogStore(spark, scratch + "-b", history={VIOLATIONS_LOG: _rows(spark, ITEMS)})
    assert history.append(VIOLATIONS_LOG, _rows(spark, ITEMS[:2])) == 0
    assert history.append(VIOLATIONS_LOG, _rows(spark, ITEMS[:2], run="run-b")) == 2
    assert history.read(VIOLATIONS_LOG).count() == 8


def test_alert_cycle_marks_exactly_the_digested_rows(spark, scratch):
    store = LogStore(spark, scratch, history={VIOLATIONS_LOG: _rows(spark, ITEMS)})
    digest = send_alerts(store, AS_OF, acked_at=AS_OF).collect()
    assert len(digest) == 1 and '"text"' in digest[0].payload
    view = {r.rule_id: r.alert_sent for r in store.violations_view().collect()}
    assert view == {"R1": True, "R2": True, "R3": False, "R4": False, "R5": True, "R6": True}
    assert store.read(OUTBOX).count() == 1
    # A second pass finds nothing and adds nothing.
    assert send_alerts(store, AS_OF, acked_at=AS_OF).count() == 0
    assert store.read(ACKS_LOG).count() == 3
    # A row arriving later stays pending.
    store.append(VIOLATIONS_LOG, _rows(spark, [("R7", "late", "orders", "high", 1, False)], run="run-late"))
    late = store.violations_view().where(F.col("rule_id") == "R7").first()
    assert late.alert_sent is False


def _failing_sender(payload):
    raise RuntimeError("chat service unavailable")


def test_failed_send_leaves_rows_pending(spark, scratch):
    store = LogStore(spark, scratch, history={VIOLATIONS_LOG: _rows(spark, ITEMS)})
    with pytest.raises(Exception):
        send_alerts(store, AS_OF, sender=_failing_sender, acked_at=AS_OF)
    assert not store.exists(ACKS_LOG)
    pending = store.violations_view().where(~F.col("alert_sent") & F.col("severity").isin("high", "critical"))
    assert pending.count() == 3


def test_acknowledgement_marks_only_the_digested_row_of_a_run_and_rule(spark, scratch):
    t1, t2 = dt.datetime(2024, 12, 31, 12), dt.datetime(2024, 12, 31, 13)
    rows = [
        ("run-a", "R1", "rule", "orders", None, "high", 1, t1, False, t1.date()),
        ("run-a", "R1", "rule", "orders", None, "HIGH", 1, t2, False, t2.date()),
    ]
    store = LogStore(spark, scratch, history={VIOLATIONS_LOG: spark.createDataFrame(rows, SCHEMAS[VIOLATIONS_LOG])})
    send_alerts(store, AS_OF, acked_at=AS_OF)
    got = {(r.severity, r.alert_sent) for r in store.violations_view().collect()}
    assert got == {("high", True), ("HIGH", False)}


def test_compaction_keeps_every_row_and_state(spark, scratch):
    import glob
    import os

    store = LogStore(spark, os.path.join(scratch, "a"), history={VIOLATIONS_LOG: _rows(spark, ITEMS)})
    for run in ("run-b", "run-c", "run-d"):
        store.append(VIOLATIONS_LOG, _rows(spark, ITEMS[:2], run=run))
    send_alerts(store, AS_OF, acked_at=AS_OF)
    before = sorted(tuple(r) for r in store.violations_view().collect())
    compact = store.compacted(os.path.join(scratch, "b"), partitions=2)
    assert sorted(tuple(r) for r in compact.violations_view().collect()) == before
    files = glob.glob(os.path.join(scratch, "b", f"{VIOLATIONS_LOG}.parquet", "*", "*.parquet"))
    assert len(files) <= 2


def test_two_runs_with_one_id_leave_one_set_of_rows(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    rows = _rows(spark, ITEMS)
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda _: LogStore(spark, scratch).append(VIOLATIONS_LOG, rows), range(6)))
    assert LogStore(spark, scratch).read(VIOLATIONS_LOG).count() == len(ITEMS)


def test_a_partly_written_run_gets_only_its_missing_rows(spark, scratch):
    store = LogStore(spark, scratch)
    assert [store.append(VIOLATIONS_LOG, _rows(spark, ITEMS[:n])) for n in (2, 5, 6)] == [2, 3, 1]
    assert sorted(r.rule_id for r in store.read(VIOLATIONS_LOG).collect()) == ["R1", "R2", "R3", "R4", "R5", "R6"]


def test_digests_with_equal_text_and_time_both_arrive(spark, scratch):
    store = LogStore(spark, scratch)
    for run in ("run-a", "run-b"):
        store.append(VIOLATIONS_LOG, _rows(spark, ITEMS[:1], run=run))
        assert send_alerts(store, AS_OF, acked_at=AS_OF).count() == 1
    sent = store.read(OUTBOX).collect()
    assert len(sent) == 2 and len({r.message for r in sent}) == 1
    assert store.violations_view().where("NOT alert_sent").isEmpty()
