"""Column-level functions: null words, number and time parsing, text output, positions."""

from sieve.functions.numbers import NUMBER_PATTERN, parse_number
from sieve.functions.text import null_if_word, to_text
from sieve.functions.times import TIMESTAMP_PATTERN, minutes_between, parse_timestamp, ts_literal

__all__ = [
    "NUMBER_PATTERN",
    "TIMESTAMP_PATTERN",
    "minutes_between",
    "null_if_word",
    "parse_number",
    "parse_timestamp",
    "to_text",
    "ts_literal",
]
