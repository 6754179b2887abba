"""Flat schemas written as 'name type, name type' without needing a session."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType,
    "bigint": LongType,
    "double": DoubleType,
    "timestamp_ntz": TimestampNTZType,
    "date": DateType,
    "boolean": BooleanType,
}


def flat_schema(spec: str) -> StructType:
    """A nullable flat StructType from 'name type, ...' (types: string, bigint,
    double, timestamp_ntz, date, boolean)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind.lower()](), True))
    return StructType(fields)
