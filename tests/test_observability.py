"""Freshness and completeness judgements at their boundaries."""

import datetime as dt

from sieve.config import CompletenessSpec, FreshnessSpec
from sieve.plans.checks import run_checks

AS_OF = "2025-01-01 00:00:00"


def _fresh(spark, values, start="2024-01-01"):
    # A made-up table with one time column for these tests.
    raw = spark.createDataFrame([(v,) for v in values], "ts string")
    spec = FreshnessSpec("events_t", "ts", 60, start)
    out = run_checks(spark, {"events_t": raw}, as_of=AS_OF, freshness_specs=[spec], completeness_specs=())
    return out.freshness.first()


def test_delay_equal_to_sla_passes_and_one_microsecond_more_fails(spark):
    row = _fresh(spark, ["2024-12-31 23:00:00", "junk"])
    assert (row.status, row.delay_minutes) == ("PASS", 60.0)
    row = _fresh(spark, ["2024-12-31 22:59:59.999999"])
    assert row.status == "FAIL" and row.delay_minutes > 60


def test_future_data_passes_with_negative_delay(spark):
    row = _fresh(spark, ["2025-01-01 00:30:00", "2024-06-01 00:00:00"])
    assert row.status == "PASS" and row.delay_minutes == -30.0
    assert row.last_updated == dt.datetime(2025, 1, 1, 0, 30)


def test_data_before_expected_start_is_skipped_with_its_delay(spark):
    row = _fresh(spark, ["2023-12-31 23:59:59.999999"])
    assert row.status == "SKIPPED" and row.delay_minutes > 0
    row = _fresh(spark, ["2024-01-01 00:00:00"])
    assert row.status == "FAIL"


def test_no_start_means_never_skipped(spark):
    row = _fresh(spark, ["2020-01-01 00:00:00"], start=None)
    assert row.status == "FAIL"


def test_empty_or_unparsable_table_fails_with_null_time_and_delay(spark):
    for values in ([], [None, "2024-01-01", "nonsense"]):
        row = _fresh(spark, values)
        assert (row.status, row.last_updated, row.delay_minutes) == ("FAIL", None, None)


def test_completeness_boundary(spark):
    raw = spark.range(10).selectExpr("CAST(id AS STRING) AS id")
    specs = [CompletenessSpec("t", 10), CompletenessSpec("t2", 11)]
    out = run_checks(spark, {"t": raw, "t2": raw}, as_of=AS_OF, freshness_specs=(), completeness_specs=specs)
    got = {r.table_name: (r.row_count, r.status) for r in out.completeness.collect()}
    assert got == {"t": (10, "PASS"), "t2": (10, "FAIL")}
