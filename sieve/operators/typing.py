"""Typed views of staged tables.

Staged tables are all text. Before checks read them, missing values are
made null (empty strings always, the CSV null words for CSV tables), and the
overlay's numeric columns are read as doubles. Both are one projection, so
Catalyst keeps column pruning and predicate pushdown on the scan below.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sieve.config import CSV_NULL_WORDS, CSV_TABLES, DB_NULL_WORDS, NUMERIC_OVERLAY
from sieve.functions.numbers import parse_number
from sieve.functions.text import null_if_word, to_text


def null_words_for(table: str, csv_tables: Iterable[str] = CSV_TABLES) -> tuple[str, ...]:
    """The null words of a table's source: CSV words for CSV tables, else only ''."""
    return CSV_NULL_WORDS if table in set(csv_tables) else DB_NULL_WORDS


def null_normalize(df: DataFrame, words: Iterable[str] = DB_NULL_WORDS) -> DataFrame:
    """Replace values equal to one of ``words`` by null in every text column."""
    words = list(words)
    return df.select(
        *[
            null_if_word(f.name, words).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stage_as_text(df: DataFrame) -> DataFrame:
    """Every column as text, names and order kept; nulls stay null."""
    return df.select(*[to_text(F.col(c)).alias(c) for c in df.columns])


def schema_cast(df: DataFrame, numeric_columns: Iterable[str]) -> DataFrame:
    """Read the given columns as doubles (non-numbers become null); others unchanged."""
    numeric = set(numeric_columns)
    return df.select(
        *[parse_number(F.col(c)).alias(c) if c in numeric else F.col(c) for c in df.columns]
    )


def typed_view(
    df: DataFrame,
    table: str,
    overlay: Mapping[str, Iterable[str]] = NUMERIC_OVERLAY,
    csv_tables: Iterable[str] = CSV_TABLES,
) -> DataFrame:
    """The table as rules read it: null-normalized, overlay columns as doubles."""
    return scan_view(df, table, overlay, csv_tables).select(*df.columns)


RAW_PREFIX = "_text_"


def scan_view(
    df: DataFrame,
    table: str,
    overlay: Mapping[str, Iterable[str]] = NUMERIC_OVERLAY,
    csv_tables: Iterable[str] = CSV_TABLES,
) -> DataFrame:
    """The typed view plus the normalized text of each numeric column (for cast checks).

    Both come from the same scanned column, so one scan serves rules and
    cast-failure counts alike.
    """
    columns = df.columns
    words = null_words_for(table, csv_tables)
    numeric = [c for c in overlay.get(table, ()) if c in columns]
    kinds = {f.name: f.dataType for f in df.schema.fields}
    normalized = {
        c: null_if_word(c, words) if isinstance(kinds[c], StringType) else F.col(c) for c in columns
    }
    typed = [
        (parse_number(normalized[c]) if c in numeric else normalized[c]).alias(c) for c in columns
    ]
    raw = [normalized[c].alias(RAW_PREFIX + c) for c in numeric]
    return df.select(*typed, *raw)
