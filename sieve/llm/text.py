"""What a word is, for every operator of this package.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, repeats included; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """How many words a text has, as long; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def normalized(text: Column) -> Column:
    """The text with every run of white space replaced by one space; '' for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
