"""Loading sources into staging and checking the fresh staging tables."""

import datetime as dt
import os
import sqlite3

from sieve.operators.logs import FRESHNESS_LOG, VIOLATIONS_LOG, LogStore
from sieve.plans import ingest
from sieve.sources.staging import StagingArea

AS_OF = "2025-01-01 00:00:00"


def _sources(scratch):
    # Made-up transactions and orders for this test.
    csv_path = os.path.join(scratch, "transactions.csv")
    with open(csv_path, "w", encoding="utf-8") as f:
        f.write("transaction_id,customer_id,transaction_date,amount,category,location\n")
        f.write("1,C1,2024-12-31 23:30:00,10.5,books,Lisboa\n")
        f.write("2,NA,2024-12-31 23:00:00,-4,books,\"Porto, PT\"\n")
        f.write("3,,not a date,abc,toys,\n")
        f.write("3,,not a date,abc,toys,\n")
    db_path = os.path.join(scratch, "shop.sqlite")
    with sqlite3.connect(db_path) as conn:
        conn.execute("CREATE TABLE shop_orders (order_id TEXT, order_purchase_timestamp TEXT, "
                     "order_delivered_customer_date TEXT, order_status TEXT)")
        conn.executemany("INSERT INTO shop_orders VALUES (?, ?, ?, ?)", [
            ("o1", "2024-12-31 10:00:00", "2024-12-30 10:00:00", "delivered"),
            ("o2", "", "2024-12-31 12:00:00", "NA"),
        ])
        conn.execute("CREATE VIEW delivered AS SELECT * FROM shop_orders WHERE order_status = 'delivered'")
    return csv_path, db_path


def _config(spark):
    t = dt.datetime(2024, 7, 1)
    rows = [
        ("R001", "Null customer_id", "customer_transactions", "q", "high", "customer_id IS NULL", t),
        ("R002", "Negative amount", "customer_transactions", "q", "medium", "amount < 0", t),
        ("R006", "Missing order timestamp", "shop_orders", "q", "high", "order_purchase_timestamp IS NULL", t),
        ("R007", "Delivered early", "shop_orders", "q", "high",
         "order_delivered_customer_date < order_purchase_timestamp", t),
        ("R019", "Duplicate id", "customer_transactions",
         "SELECT COUNT(*) - COUNT(DISTINCT transaction_id) FROM customer_transactions", "high", None, t),
    ]
    return spark.createDataFrame(
        rows, "rule_id string, rule_name string, table_name string, rule_sql string, severity string, "
              "predicate string, updated_at timestamp_ntz")


def test_load_then_check(spark, scratch):
    csv_path, db_path = _sources(scratch)
    staging = StagingArea(spark, os.path.join(scratch, "staging"))
    store = LogStore(spark, os.path.join(scratch, "state"))
    results, counts = ingest.load_then_check(
        spark, {"customer_transactions": csv_path}, db_path, staging, store, _config(spark), AS_OF)
    assert {(r.table_name, r.row_count) for r in counts.collect()} == {
        ("customer_transactions", 4), ("shop_orders", 2)}
    got = {r.rule_id: (r.violation_count, r.status) for r in results.collect()}
    assert got == {"R001": (3, "FAIL"), "R002": (1, "FAIL"), "R006": (1, "FAIL"),
                   "R007": (1, "FAIL"), "R019": (1, "FAIL")}
    # Database text keeps 'NA'; only the CSV path turns null words into nulls.
    assert staging.read("shop_orders").where("order_status = 'NA'").count() == 1
    assert staging.read("customer_transactions").where("customer_id IS NULL").count() == 3
    assert "delivered" not in staging.tables()
    fresh = {r.table_name: r.status for r in store.read(FRESHNESS_LOG).collect()}
    assert fresh["customer_transactions"] == "PASS"
    assert store.read(VIOLATIONS_LOG).count() == 5
    # A second load replaces the first; nothing is appended to staging.
    ingest.db_ingest_all(spark, db_path, staging)
    assert staging.read("shop_orders").count() == 2
