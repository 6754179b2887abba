"""A dry run of rule changes, before the registry is touched."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sieve.config import ALERT_SEVERITIES, REGISTRY_SEED_CUTOFF
from sieve.operators.logs import LogStore
from sieve.operators.registry import batches, seed, split_batch
from sieve.operators.rules import ERROR, FAIL, Rule, RuleResult, rules_from_registry
from sieve.plans.checks import run_checks
from sieve.plans.settings import SHIPPED_SETTINGS, Settings, load_settings
from sieve.session import scratch_dir
from sieve.sources.tables import read_table

PREVIEW = (
    "rule_id string, change string, old_count bigint, old_status string, new_count bigint, new_status string, "
    "old_alerts boolean, new_alerts boolean, only_old bigint, only_new bigint"
)


def _only(rule: Rule, other: Rule) -> str:
    # Line breaks end a comment that a predicate may close with.
    return f"({rule.predicate}\n) AND NOT coalesce(({other.predicate}\n), false)"


def _alerts(result: RuleResult | None) -> bool:
    return result is not None and result.status == FAIL and result.rule.severity in ALERT_SEVERITIES


def preview_changes(
    spark: SparkSession, tables: dict[str, DataFrame], registry: DataFrame, changes: DataFrame, settings: Settings,
    suspects: set[str] = frozenset(),
) -> DataFrame:
    """What each changed rule counts and alerts, against its registered version.

    Both versions, and the rows that only one of them finds, are counted in
    the same scan of each table. ``changes`` holds accepted rules only.
    """
    new = {r.rule_id: r for r in rules_from_registry(changes)}
    old = {r.rule_id: r for r in rules_from_registry(registry) if r.rule_id in new}
    rules = []
    for rule_id, rule in new.items():
        before = old.get(rule_id)
        rules.append(replace(rule, rule_id=f"new {rule_id}"))
        if before is None:
            continue
        rules.append(replace(before, rule_id=f"old {rule_id}"))
        if None not in (rule.predicate, before.predicate) and rule.table_name == before.table_name:
            rules.append(replace(rule, rule_id=f"only new {rule_id}", predicate=_only(rule, before)))
            rules.append(replace(rule, rule_id=f"only old {rule_id}", predicate=_only(before, rule)))
    apart = {f"{version} {rule_id}" for rule_id in suspects for version in ("new", "old", "only new", "only old")}
    only_rules = settings.checks() | {"freshness_specs": (), "completeness_specs": ()}
    results = run_checks(
        spark, tables, rules, count_rows=False, count_cast_failures=False, suspects=apart, **only_rules
    ).rule_results

    def row(rule_id: str) -> tuple:
        after, before = results[f"new {rule_id}"], results.get(f"old {rule_id}")
        comparable = before is not None and ERROR not in (after.status, before.status)
        apart = [results.get(f"only {version} {rule_id}") if comparable else None for version in ("old", "new")]
        return (
            rule_id, "new" if before is None else "replaced",
            before and before.violation_count, before and before.status, after.violation_count, after.status,
            _alerts(before), _alerts(after), *[r and r.violation_count for r in apart],
        )

    return spark.createDataFrame([row(rule_id) for rule_id in sorted(new)], PREVIEW)


def rule_change_preview(
    spark: SparkSession,
    folder: str,
    cutoff: str = REGISTRY_SEED_CUTOFF,
    settings_path: str = SHIPPED_SETTINGS,
    report_dir: str | None = None,
) -> DataFrame:
    """Try the rule rows written at or after ``cutoff`` against the registry of the earlier ones.

    Registry, logs and outbox stay as they are. Rejected changes are written,
    with the reason, to ``dq_rule_rejections`` under ``report_dir``.
    """
    settings = load_settings(spark, settings_path)
    first, later = batches(read_table(spark, folder, "dq_rule_config"), cutoff)
    accepted, rejected = split_batch(later)
    rejected.write.mode("append").parquet(os.path.join(report_dir or scratch_dir(spark, "preview"), "dq_rule_rejections"))
    suspects = LogStore(spark, folder).broken_rules()
    return preview_changes(spark, settings.read(spark, folder), seed(first)[0], accepted, settings, suspects)
