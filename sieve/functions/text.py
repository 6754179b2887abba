"""Text handling: null words and conversion of any column to text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql_literal(word: str) -> str | None:
    if "'" in word or "\\" in word:
        return None
    return f"'{word}'"


def null_if_word(col: Column | str, words: Iterable[str]) -> Column:
    """Null when the value is exactly one of ``words``; otherwise unchanged.

    For a column name the test is one SQL ``IN`` expression, which Catalyst
    turns into a hash-set lookup and which costs a single call to build.
    """
    words = list(words)
    literals = [_sql_literal(w) for w in words]
    if isinstance(col, str) and words and all(lit is not None for lit in literals):
        quoted = "`" + col.replace("`", "``") + "`"
        return F.when(~F.expr(f"{quoted} IN ({', '.join(literals)})"), F.col(col))
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(words), c)


def to_text(col: Column | str) -> Column:
    """The value as text; nulls stay null.

    Timestamps print as 'yyyy-MM-dd HH:mm:ss' plus the fraction without
    trailing zeros, dates as 'yyyy-MM-dd', integers in plain decimal.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
