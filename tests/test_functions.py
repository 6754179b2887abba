"""Edge cases of number parsing, timestamp parsing, null words and text output."""

import datetime as dt

from pyspark.sql import functions as F

from sieve.config import CSV_NULL_WORDS
from sieve.functions.numbers import is_bad_number, parse_number
from sieve.functions.times import minutes_between, parse_timestamp, ts_literal
from sieve.operators.typing import null_normalize, stage_as_text


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_number_accepts_plain_decimal_exponent_and_padding(spark):
    values = ["4", "4.0", "1e3", " 4", "-1", "+2.5", ".5", "1.5E-2", "12."]
    got = [r[0] for r in _one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [4.0, 4.0, 1000.0, 4.0, -1.0, 2.5, 0.5, 0.015, 12.0]


def test_parse_number_rejects_words_commas_currency_and_specials(spark):
    values = ["abc", "12,50", "1.234,56", "$15.00", "R$ 45.00", "NaN", "Infinity", "--", "0.0.1", " ", "1\n", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [None] * len(values)


def test_cast_failure_counts_present_non_numbers_only(spark):
    df = _one_col(spark, ["4", "abc", None, " ", "4.0"])
    assert df.where(is_bad_number(F.col("v"))).count() == 2


def test_parse_timestamp_shapes(spark):
    values = [
        "2024-01-02 03:04:05",
        "2024-01-02 03:04:05.1",
        "2024-01-02 03:04:05.123456",
        "2024-01-02",
        "2024-01-02T03:04:05",
        "2024-1-2 03:04:05",
        "2024-13-01 00:00:00",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2024-02-30 00:00:00",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:05.1234567",
        "junk",
        None,
    ]
    got = [r[0] for r in _one_col(spark, values).select(parse_timestamp("v")).collect()]
    assert got[:3] == [
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5, 100000),
        dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
    ]
    assert got[3:] == [None] * (len(values) - 3)


def test_minutes_between_is_fractional_and_signed(spark):
    df = spark.range(1).select(
        minutes_between(ts_literal("2024-01-01 00:00:00"), ts_literal("2024-01-01 01:00:00.000001")).alias("a"),
        minutes_between(ts_literal("2024-01-01 02:00:00"), ts_literal("2024-01-01 01:00:00")).alias("b"),
    )
    a, b = df.first()
    assert a == 60 + 1 / 60_000_000
    assert b == -60.0


def test_null_words_are_exact(spark):
    values = ["", "NA", " NA", "Null", " ", "null", "#N/A", "ok"]
    csv = [r[0] for r in null_normalize(_one_col(spark, values), CSV_NULL_WORDS).collect()]
    assert csv == [None, None, " NA", "Null", " ", None, None, "ok"]
    db = [r[0] for r in null_normalize(_one_col(spark, values), ("",)).collect()]
    assert db == [None, "NA", " NA", "Null", " ", "null", "#N/A", "ok"]


def test_stage_as_text_formats(spark):
    df = spark.createDataFrame(
        [(-5, dt.datetime(2024, 10, 1, 10, 3, 54, 405740), dt.date(2024, 10, 1), None)],
        "n bigint, t timestamp_ntz, d date, s string",
    )
    row = stage_as_text(df).first()
    assert tuple(row) == ("-5", "2024-10-01 10:03:54.40574", "2024-10-01", None)
    assert stage_as_text(df).columns == ["n", "t", "d", "s"]


def test_distributed_positions_match_a_global_row_number(spark):
    from pyspark.sql import Window

    from sieve.functions.ordering import with_position

    df = spark.range(5000).selectExpr(
        "IF(id % 97 = 0, NULL, CAST(id % 13 AS STRING)) AS k", "id * 7919 % 5003 AS v", "id"
    ).repartition(11)
    order = [F.asc_nulls_first("k"), F.desc("v"), F.asc("id")]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    want = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))
