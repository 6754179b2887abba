"""Property tests: the JVM parsers agree with plain-Python references on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sieve.functions.numbers import parse_number
from sieve.functions.times import parse_timestamp

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?")


def number_reference(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    return float(stripped) if NUMBER.fullmatch(stripped) else None


def time_reference(text):
    if text is None:
        return None
    m = TIME.fullmatch(text)
    if not m or m.group(1) == "0000":
        return None
    fraction = int((m.group(8) or "0").ljust(6, "0"))
    try:
        return dt.datetime(*(int(m.group(i)) for i in range(1, 7)), fraction)
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? ?\Z"),
    st.text(alphabet="0123456789.,eE+- $aN", max_size=8),
)

time_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}-[01][0-9]-[0-3][0-9][ T][0-2][0-9]:[0-5][0-9]:[0-6][0-9](\.[0-9]{1,7})?\Z"),
    st.text(alphabet="0123456789-: .T", max_size=22),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_parse_number_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [number_reference(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=40))
def test_parse_timestamp_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got == [time_reference(v) for v in values]


CT_VALUE = st.one_of(st.none(), st.sampled_from(["", "NA", "null", " ", "-3", "0", "2.5", "1e2", "abc", "C1", "-0.5"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(CT_VALUE, CT_VALUE, CT_VALUE), min_size=0, max_size=60))
def test_fused_rule_counts_equal_python_brute_force(spark, rows):
    from sieve.config import CSV_NULL_WORDS
    from sieve.operators.rulepack import COALESCED_AMOUNT_RULE, SHIPPED_RULES
    from sieve.operators.rules import evaluate_rules
    from sieve.operators.typing import scan_view

    table = "customer_transactions"
    df = spark.createDataFrame(rows, "customer_id string, transaction_date string, amount string")
    rules = [r for r in SHIPPED_RULES if r.table_name == table] + [COALESCED_AMOUNT_RULE]
    results, _ = evaluate_rules(spark, {table: scan_view(df, table)}, rules)

    def norm(v):
        return None if v is None or v in CSV_NULL_WORDS else v

    amounts = [number_reference(norm(a)) for _, _, a in rows]
    want = {
        "R001": sum(norm(c) is None for c, _, _ in rows),
        "R003": sum(norm(d) is None for _, d, _ in rows),
        "R002": sum(a is not None and a < 0 for a in amounts),
        "R018": sum((a if a is not None else 0) < 0 for a in amounts),
    }
    assert {k: results[k].violation_count for k in want} == want
