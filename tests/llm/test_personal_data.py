"""Personal data against plain patterns. All names, numbers and keys are made up for the tests."""

import random
import re

import pytest

from sieve.llm import personal_data
from sieve.llm.personal_data import CERTAIN, find_spans, luhn, masked_text, mod97


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m)]


def test_certain_kinds_equal_plain_patterns():
    rng = random.Random(5)
    found = 0
    for _ in range(20000):
        text = "".join(rng.choice("aé@..-+ 12%50()\n") for _ in range(rng.randint(0, 60)))
        spans = [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in CERTAIN]
        assert spans == _plain(text)
        found += len(spans)
    assert found > 200


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("IBAN: GB82 WEST 1234 5698 7654 33", []),
        ("call me at 555 0123 456", ["local_phone"]),
        ("we counted 555 0123 456 birds", []),
        ('token = "24be64439e3e49cf46b2d7c90f3602a3"', ["credential"]),
        ("commit 24be64439e3e49cf46b2d7c90f3602a3", []),
        ("My SSN is 123-45-6789.", ["social_security"]),
        ("My SSN is 000-45-6789.", []),
        ("Amex card 3782 822463 10005", ["short_card"]),
    ],
)
def test_context_and_checksums_decide(text, kinds):
    assert [s["kind"] for s in find_spans(text)] == kinds


def test_masked_text():
    assert masked_text("write to a.b@example.org, or +49 (30) 1234567!") == "write to [email], or [phone]!"
    assert masked_text("nothing") == "nothing" and masked_text(None) is None and masked_text("") == ""


def test_long_runs_take_linear_time():
    for part in ("1", "1.", "a", "a@", "+1 ", "A1-", "1 "):
        find_spans(part * (300_000 // len(part)))


def test_columns(spark):
    texts = [None, "", "x@example.org é y@example.org", "x@example.org é y@example.org", "ask 10.0.0.1 " + "word " * 50000]
    docs = spark.createDataFrame([(t, "k") for t in texts], "text string, found string")
    got = [[s["kind"] for s in r.spans] for r in docs.select(personal_data.personal_data(docs).alias("spans")).collect()]
    assert got == [[], [], ["email"] * 2, ["email"] * 2, ["ip"]]
    masked = [r.text for r in personal_data.without_personal_data(docs).collect()]
    assert masked[:3] == [None, "", "[email] é [email]"] and masked[4].startswith("ask [ip] word")
    assert docs.limit(0).select(personal_data.personal_data(docs)).count() == 0
