"""The command-line entry runs a job and writes its result."""

import os

from sieve.plans import cli
from tests.conftest import data_dir


def test_cli_observability_run_writes_result(spark, scratch):
    out = os.path.join(scratch, "out")
    cli.main(["observability_run", "--folder", data_dir("sf0.001"), "--state-dir",
              os.path.join(scratch, "state"), "--as-of", "2025-01-01 00:00:00", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sorted((r.check_kind, r.table_name) for r in rows) == [
        ("completeness", "customer_transactions"), ("completeness", "shop_orders"),
        ("freshness", "customer_transactions"), ("freshness", "order_reviews"), ("freshness", "shop_orders"),
    ]
