"""SQL fragments for writing reference queries in DuckDB's dialect.

Expected-result queries state what a job must return in plain SQL over the
same tables, for tests that compare the Spark job with DuckDB. These helpers
spell the shared definitions once: null words, strict numbers, strict times.
"""

from __future__ import annotations

from sieve.config import CSV_NULL_WORDS

_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in CSV_NULL_WORDS)

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def csv_null(col: str) -> str:
    """A CSV-sourced column with empty strings and null words made null."""
    return f"(CASE WHEN {col} IN ({_WORDS}) THEN NULL ELSE {col} END)"


def db_null(col: str) -> str:
    """A database-sourced column with empty strings made null."""
    return f"NULLIF({col}, '')"


def num(text: str) -> str:
    """Strict number reading of a text expression (null when not a number)."""
    t = f"trim({text}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN CAST({t} AS DOUBLE) END)"


def ts(text: str) -> str:
    """Strict 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' reading of a text expression."""
    whole = f"try_strptime(substr({text}, 1, 19), '%Y-%m-%d %H:%M:%S')"
    frac = f"COALESCE(CAST(round(CAST('0' || substr({text}, 20) AS DECIMAL(8, 6)) * 1000000) AS BIGINT), 0)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{TIME_RE}') AND substr({text}, 1, 4) <> '0000' "
        f"THEN {whole} + to_microseconds({frac}) END)"
    )


def current_registry(config: str = "dq_rule_config", cutoff: str = "2024-11-01 00:00:00") -> str:
    """The registry after seeding from rows before ``cutoff`` and upserting the rest."""
    return f"""
    WITH seed AS (SELECT * FROM {config} WHERE updated_at < TIMESTAMP '{cutoff}'),
    seed_ok AS (
        SELECT * FROM seed WHERE rule_id IS NOT NULL
        AND rule_id IN (SELECT rule_id FROM seed GROUP BY rule_id HAVING COUNT(*) = 1)),
    chg AS (SELECT * FROM {config} WHERE updated_at >= TIMESTAMP '{cutoff}'),
    chg_ok AS (
        SELECT * FROM chg WHERE rule_id IS NOT NULL
        AND rule_id IN (SELECT rule_id FROM chg GROUP BY rule_id HAVING COUNT(*) = 1))
    SELECT rule_id, rule_name, table_name, rule_sql, severity, predicate, updated_at FROM seed_ok
    WHERE rule_id NOT IN (SELECT rule_id FROM chg_ok)
    UNION ALL
    SELECT rule_id, rule_name, table_name, rule_sql, severity, predicate, updated_at FROM chg_ok
    """
