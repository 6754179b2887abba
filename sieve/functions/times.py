"""Time parsing and arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional 1 to 6 digit fraction, all fields
# zero-padded, one space between date and time, nothing else.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"


def parse_timestamp(col: Column | str) -> Column:
    """A TIMESTAMP_NTZ for well-formed text, else null.

    The shape is checked by a regular expression, then the fields are built
    into a timestamp with ``try_make_timestamp_ntz``, which rejects
    impossible dates and times. No time zone is involved. Year 0000 is not
    a calendar year and gives null.
    """
    c = F.col(col) if isinstance(col, str) else col

    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    seconds = F.substring(c, 18, 9).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds
    )
    return F.when(c.rlike(TIMESTAMP_PATTERN) & (F.substring(c, 1, 4) != "0000"), built)


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    return F.lit(value).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)
