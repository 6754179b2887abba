"""Reading text as numbers, strictly.

A value is a number when, after removing surrounding spaces, it is an
optional sign, digits with an optional fraction (or a point and digits) and
an optional exponent. Comma decimals, currency signs, words, NaN and
Infinity are not numbers. The check is a JVM regular expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; \z anchors at the very end (``$`` would allow a final newline).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col: Column | str) -> Column:
    """The double value of a numeric text, or null when it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_bad_number(col: Column | str) -> Column:
    """True for a present value that is not a number (a cast failure)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_number(c).isNull()
