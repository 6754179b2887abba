"""Jobs on whole source tables: column profiles, references, and the gate before publishing."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF, run_id_for
from sieve.operators.references import shared_columns
from sieve.operators.rules import ERROR, rules_from_registry
from sieve.operators.typing import RAW_PREFIX, null_normalize, null_words_for, scan_view, stage_as_text, typed_view
from sieve.plans.checks import run_checks
from sieve.plans.rules import registry_rules
from sieve.plans.runs import error_rows
from sieve.plans.settings import SHIPPED_SETTINGS, load_settings
from sieve.session import scratch_dir
from sieve.sources.staging import StagingArea

#: Sketches of 2^14 registers count distinct values with a standard error under 1 percent.
SKETCH_BITS = 14


def profile_table(df: DataFrame, table: str, overlay, csv_tables) -> DataFrame:
    """One row per column of ``df``, from a single scan without a shuffle of rows."""
    view = scan_view(stage_as_text(df), table, overlay, csv_tables)
    numeric = {c for c in df.columns if RAW_PREFIX + c in view.columns}
    text = {c: F.col(RAW_PREFIX + c if c in numeric else c) for c in df.columns}
    number = {c: F.col(c) if c in numeric else F.lit(None).cast("double") for c in df.columns}
    measures = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(text[c].isNull()).alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text[c], SKETCH_BITS)), F.lit(0)).alias("distinct_count"),
            F.min(text[c]).alias("min_value"),
            F.max(text[c]).alias("max_value"),
            F.min(number[c]).alias("min_number"),
            F.max(number[c]).alias("max_number"),
        )
        for c in df.columns
    ]
    columns = view.agg(F.array(*measures).alias("columns"))
    return columns.select(F.lit(table).alias("table_name"), F.inline("columns"))


def source_profile(spark: SparkSession, folder: str, settings_path: str = SHIPPED_SETTINGS) -> DataFrame:
    """Missing values, distinct values and range of every column of every source table."""
    settings = load_settings(spark, settings_path)
    tables = settings.read(spark, folder)
    profiles = [profile_table(df, name, settings.overlay, settings.csv_tables) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)


def reference_discovery(spark: SparkSession, folder: str, settings_path: str = SHIPPED_SETTINGS) -> DataFrame:
    """Which columns refer to which tables, with the rows that would break a referential rule."""
    settings = load_settings(spark, settings_path)
    return shared_columns(
        {
            name: null_normalize(stage_as_text(df), null_words_for(name, settings.csv_tables))
            for name, df in settings.read(spark, folder).items()
        }
    )


def quality_gate(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    settings_path: str = SHIPPED_SETTINGS,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Split every source table into rows to publish and rows that break a rule.

    ``out_dir`` gets both parts of each table, with the text as stored, under
    ``published`` and ``held_back``, and the rules that cannot be evaluated as
    ``rule_errors``. A rerun becomes the newest load of each. Returns
    (table_name, row_key, rule_ids) of the held-back rows.
    """
    settings = load_settings(spark, settings_path)
    tables = settings.read(spark, folder)
    rules = [r for r in rules_from_registry(registry_rules(spark, folder)) if r.predicate is not None]
    # One counting scan finds the rules that fail, so none can stop the split.
    only_rules = settings.checks() | {"freshness_specs": (), "completeness_specs": ()}
    outcome = run_checks(spark, tables, rules, as_of=as_of, count_rows=False, count_cast_failures=False, **only_rules)
    usable = [r.rule for r in outcome.rule_results.values() if r.status != ERROR]

    root = out_dir or scratch_dir(spark, "gate")
    published, held_back = (StagingArea(spark, os.path.join(root, part)) for part in ("published", "held_back"))
    StagingArea(spark, root).write(error_rows(outcome, spark, run_id_for(as_of), as_of), "rule_errors")
    held = []
    for name, df in tables.items():
        stored = df.withColumn("_stored", F.struct(*df.columns))
        own = sorted((r for r in usable if r.table_name == name), key=lambda r: r.rule_id)
        broken = [F.when(F.expr(r.predicate), F.lit(r.rule_id)) for r in own]
        judged = typed_view(stored, name, settings.overlay, settings.csv_tables).select(
            "_stored", F.array_compact(F.array(F.lit(None).cast("string"), *broken)).alias("_broken")
        )
        published.write(judged.where(F.size("_broken") == 0).select("_stored.*"), name)
        held_back.write(
            judged.where(F.size("_broken") > 0).select("_stored.*", F.array_join("_broken", ",").alias("rule_ids")), name
        )
        rows = held_back.read(name)
        held.append(rows.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"), "rule_ids"))
    return reduce(DataFrame.unionByName, held)
