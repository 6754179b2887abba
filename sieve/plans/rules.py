"""Rule jobs: the registry, the rule suite and single-rule queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF, REGISTRY_SEED_CUTOFF, SOURCE_TABLES
from sieve.functions.times import ts_literal
from sieve.operators import integrity
from sieve.operators.logs import LogStore
from sieve.operators.registry import RegistryStore, batches, current_registry, registry_path, seed, upsert
from sieve.operators.rulepack import shipped_rule
from sieve.operators.rules import ERROR, FAIL, count_where, evaluate_query_rules, rules_from_registry, table_views
from sieve.operators.typing import typed_view
from sieve.plans import duck
from sieve.plans.checks import run_checks, typed_views
from sieve.session import scratch_dir
from sieve.sources.tables import read_table, read_tables


def registry_rules(spark: SparkSession, folder: str, cutoff: str = REGISTRY_SEED_CUTOFF) -> DataFrame:
    """The current registry of a rule history table ``dq_rule_config``."""
    return current_registry(read_table(spark, folder, "dq_rule_config"), cutoff)


def _store(spark: SparkSession, state_dir: str | None) -> tuple[RegistryStore, str]:
    root = state_dir or scratch_dir(spark, "registry")
    return RegistryStore(spark, registry_path(root)), root


def _report_rejected(rejected: DataFrame, root: str, version: int) -> None:
    (
        rejected.withColumn("version", F.lit(version))
        .write.mode("append")
        .parquet(os.path.join(root, "dq_rule_rejections"))
    )


def rule_registry(
    spark: SparkSession, folder: str, cutoff: str = REGISTRY_SEED_CUTOFF, state_dir: str | None = None
) -> DataFrame:
    """Seed the registry from the rule rows written before ``cutoff``; store it as a version.

    Rows without an id, and every row of an id repeated in the batch, are
    rejected and recorded in ``dq_rule_rejections``.
    """
    store, root = _store(spark, state_dir)
    seed_batch, _ = batches(read_table(spark, folder, "dq_rule_config"), cutoff)
    registry, rejected = seed(seed_batch)
    version = store.write(registry)
    _report_rejected(rejected, root, version)
    return store.read(version)


def rule_upsert(
    spark: SparkSession, folder: str, cutoff: str = REGISTRY_SEED_CUTOFF, state_dir: str | None = None
) -> DataFrame:
    """Apply the rule rows written at or after ``cutoff`` to the seeded registry.

    The seed and the result are stored as consecutive versions; the older
    one stays readable.
    """
    store, root = _store(spark, state_dir)
    seeded = rule_registry(spark, folder, cutoff, state_dir=root)
    _, change_batch = batches(read_table(spark, folder, "dq_rule_config"), cutoff)
    registry, rejected = upsert(seeded, change_batch)
    version = store.write(registry)
    _report_rejected(rejected, root, version)
    return store.read(version)


def total_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: how many rules the current registry holds."""
    return registry_rules(spark, folder).agg(F.count(F.lit(1)).alias("total_rules"))


def evaluate_registry(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF):
    rules = rules_from_registry(registry_rules(spark, folder))
    raw = read_tables(spark, folder, SOURCE_TABLES)
    return run_checks(
        spark, raw, rules, as_of=as_of, freshness_specs=(), completeness_specs=(),
        count_rows=False, count_cast_failures=False, suspects=LogStore(spark, folder).broken_rules(),
    )


def rule_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every current rule with its violation count and PASS, FAIL or ERROR status."""
    out = evaluate_registry(spark, folder)
    return out.rules.drop("error")


def violations(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The violated rules of one evaluation with their counts, stamped with the check time."""
    out = evaluate_registry(spark, folder, as_of)
    return out.rules.where(F.col("status") == FAIL).select(
        "rule_id", "rule_name", "table_name", "severity", "violation_count",
        ts_literal(as_of).alias("check_time"),
    )


def rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that cannot be evaluated, with the reason; the other rules still run."""
    out = evaluate_registry(spark, folder)
    return out.rules.where(F.col("status") == ERROR).select("rule_id", "table_name", "status", "error")


def sql_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Free-form rule queries: the first cell of each query's first row is its count."""
    rules = [r for r in rules_from_registry(registry_rules(spark, folder)) if r.predicate is None]
    with table_views(spark, typed_views(spark, folder, SOURCE_TABLES)):
        results = evaluate_query_rules(spark, rules, LogStore(spark, folder).broken_rules())
    rows = [(rid, r.violation_count if r.status != ERROR else None, r.status) for rid, r in sorted(results.items())]
    return spark.createDataFrame(rows, "rule_id string, violation_count bigint, status string")


def shipped_rule_count(spark: SparkSession, folder: str, rule_id: str) -> DataFrame:
    """One row, ``violation_count``: a shipped predicate rule on its own table."""
    rule = shipped_rule(rule_id)
    typed = typed_view(read_table(spark, folder, rule.table_name), rule.table_name)
    return count_where(typed, rule.predicate)


def rule_null_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without a customer id."""
    return shipped_rule_count(spark, folder, "R001")


def rule_negative_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with a negative amount; zero passes."""
    return shipped_rule_count(spark, folder, "R002")


def rule_missing_transaction_date(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without a transaction date."""
    return shipped_rule_count(spark, folder, "R003")


def rule_invalid_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose score is a number outside 1 to 5."""
    return shipped_rule_count(spark, folder, "R004")


def rule_missing_review_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews without a creation date."""
    return shipped_rule_count(spark, folder, "R005")


def rule_missing_order_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without a purchase timestamp."""
    return shipped_rule_count(spark, folder, "R006")


def rule_delivered_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered earlier than purchased, compared as text."""
    return shipped_rule_count(spark, folder, "R007")


def rule_nonpositive_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose weight is zero or negative."""
    return shipped_rule_count(spark, folder, "R008")


def rule_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products without a category."""
    return shipped_rule_count(spark, folder, "R009")


def rule_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points missing a latitude or longitude number."""
    return shipped_rule_count(spark, folder, "R010")


def rule_seller_location(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers without city or state."""
    return shipped_rule_count(spark, folder, "R011")


def rule_invalid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose price is missing, zero or negative."""
    return shipped_rule_count(spark, folder, "R013")


def rule_invalid_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose value is missing or negative; zero passes."""
    return shipped_rule_count(spark, folder, "R014")


def rule_coalesced_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Negative amounts, with missing amounts taken as zero."""
    return shipped_rule_count(spark, folder, "R018")


def _db_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return typed_view(read_table(spark, folder, name), name)


def rule_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows that repeat an id already seen (rows minus distinct ids)."""
    return integrity.surplus_count(_db_table(spark, folder, "customer_transactions"), ["transaction_id"])


def rule_duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus order lines sharing an order id and (numeric) line number."""
    return integrity.surplus_count(_db_table(spark, folder, "order_items"), ["order_id", "order_item_id"])


def rule_orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order id names no order."""
    return integrity.orphan_count(
        _db_table(spark, folder, "order_items"), _db_table(spark, folder, "shop_orders"), "order_id"
    )


def rule_orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no order line."""
    return integrity.orphan_count(
        _db_table(spark, folder, "shop_orders"), _db_table(spark, folder, "order_items"), "order_id"
    )


def rule_orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose order id names no order."""
    return integrity.orphan_count(
        _db_table(spark, folder, "order_reviews"), _db_table(spark, folder, "shop_orders"), "order_id"
    )


def rule_orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose order id names no order."""
    return integrity.orphan_count(
        _db_table(spark, folder, "order_payments"), _db_table(spark, folder, "shop_orders"), "order_id"
    )


# Expected results as SQL (DuckDB) for the registry and the single-rule queries.
RULE_REGISTRY_SQL = """
WITH seed AS (SELECT * FROM dq_rule_config WHERE updated_at < TIMESTAMP '2024-11-01 00:00:00')
SELECT rule_id, rule_name, table_name, rule_sql, severity, predicate, updated_at FROM seed
WHERE rule_id IS NOT NULL AND rule_id IN (SELECT rule_id FROM seed GROUP BY rule_id HAVING COUNT(*) = 1)
"""

RULE_UPSERT_SQL = duck.current_registry()

_CT = "customer_transactions"


def _count_sql(table: str, condition: str) -> str:
    return f"SELECT CAST(COUNT(*) FILTER (WHERE {condition}) AS BIGINT) AS violation_count FROM {table}"


def _c(col: str) -> str:
    return duck.csv_null(col)


def _d(col: str) -> str:
    return duck.db_null(col)


RULE_NULL_CUSTOMER_ID_SQL = _count_sql(_CT, f"{_c('customer_id')} IS NULL")
RULE_NEGATIVE_AMOUNT_SQL = _count_sql(_CT, f"{duck.num(_c('amount'))} < 0")
RULE_MISSING_TRANSACTION_DATE_SQL = _count_sql(_CT, f"{_c('transaction_date')} IS NULL")
RULE_INVALID_REVIEW_SCORE_SQL = _count_sql(
    "order_reviews", f"{duck.num(_d('review_score'))} NOT BETWEEN 1 AND 5"
)
RULE_MISSING_REVIEW_DATE_SQL = _count_sql("order_reviews", f"{_d('review_creation_date')} IS NULL")
RULE_MISSING_ORDER_TIMESTAMP_SQL = _count_sql("shop_orders", f"{_d('order_purchase_timestamp')} IS NULL")
RULE_DELIVERED_BEFORE_PURCHASE_SQL = _count_sql(
    "shop_orders", f"{_d('order_delivered_customer_date')} < {_d('order_purchase_timestamp')}"
)
RULE_NONPOSITIVE_WEIGHT_SQL = _count_sql("products", f"{duck.num(_d('product_weight_g'))} <= 0")
RULE_MISSING_CATEGORY_SQL = _count_sql("products", f"{_d('product_category_name')} IS NULL")
RULE_MISSING_COORDINATES_SQL = _count_sql(
    "geolocation",
    f"{duck.num(_d('geolocation_lat'))} IS NULL OR {duck.num(_d('geolocation_lng'))} IS NULL",
)
RULE_SELLER_LOCATION_SQL = _count_sql("sellers", f"{_d('seller_city')} IS NULL OR {_d('seller_state')} IS NULL")
RULE_INVALID_PRICE_SQL = _count_sql(
    "order_items", f"{duck.num(_d('price'))} IS NULL OR {duck.num(_d('price'))} <= 0"
)
RULE_INVALID_PAYMENT_SQL = _count_sql(
    "order_payments", f"{duck.num(_d('payment_value'))} IS NULL OR {duck.num(_d('payment_value'))} < 0"
)
RULE_COALESCED_AMOUNT_SQL = _count_sql(_CT, f"COALESCE({duck.num(_c('amount'))}, 0) < 0")

RULE_DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT CAST(COUNT(*) - COUNT(DISTINCT {_c('transaction_id')}) AS BIGINT) AS violation_count FROM {_CT}
"""

RULE_DUPLICATE_ORDER_LINES_SQL = f"""
SELECT CAST((SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (
    SELECT DISTINCT {_d('order_id')} AS o, {duck.num(_d('order_item_id'))} AS n FROM order_items)
    WHERE o IS NOT NULL AND n IS NOT NULL) AS BIGINT) AS violation_count
"""


def _orphans_sql(child: str, parent: str) -> str:
    return f"""
SELECT CAST(COUNT(*) AS BIGINT) AS violation_count FROM {child} c
WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {_d('p.order_id')} = {_d('c.order_id')})
"""


RULE_ORPHAN_ORDER_ITEMS_SQL = _orphans_sql("order_items", "shop_orders")
RULE_ORDERS_WITHOUT_ITEMS_SQL = _orphans_sql("shop_orders", "order_items")
RULE_ORPHAN_REVIEWS_SQL = _orphans_sql("order_reviews", "shop_orders")
RULE_ORPHAN_PAYMENTS_SQL = _orphans_sql("order_payments", "shop_orders")
