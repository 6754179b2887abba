"""The shipped rule pack and the builders behind it.

Six predicate builders cover the shipped rules: not-null, any-null, lower
bound, range, column order, and required with lower bound. The shipped
rules are listed as data (id, name, table, severity, predicate) so that a
registry can be seeded from them.
"""

from __future__ import annotations

from sieve.operators.rules import Rule


def is_missing(column: str) -> str:
    return f"{column} IS NULL"


def any_missing(*columns: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def below(column: str, bound: float, inclusive: bool = False) -> str:
    return f"{column} {'<=' if inclusive else '<'} {bound}"


def outside(column: str, low: float, high: float) -> str:
    return f"{column} NOT BETWEEN {low} AND {high}"


def earlier_than(column: str, other: str) -> str:
    return f"{column} < {other}"


def missing_or_below(column: str, bound: float, inclusive: bool = False) -> str:
    return f"{is_missing(column)} OR {below(column, bound, inclusive)}"


def _rule(rule_id: str, name: str, table: str, severity: str, predicate: str) -> Rule:
    return Rule(rule_id, name, table, f"SELECT COUNT(*) FROM {table} WHERE {predicate}", severity, predicate)


# The shipped rules: id, name, table, severity and the row condition that
# marks a violation. Orders live in the table ``shop_orders`` here.
SHIPPED_RULES = (
    _rule("R001", "Null customer_id", "customer_transactions", "high", is_missing("customer_id")),
    _rule("R002", "Negative amount", "customer_transactions", "medium", below("amount", 0)),
    _rule("R003", "Missing transaction_date", "customer_transactions", "high", is_missing("transaction_date")),
    _rule("R004", "Invalid review score", "order_reviews", "high", outside("review_score", 1, 5)),
    _rule("R005", "Missing review creation date", "order_reviews", "medium", is_missing("review_creation_date")),
    _rule("R006", "Missing order timestamp", "shop_orders", "high", is_missing("order_purchase_timestamp")),
    _rule("R007", "Delivered earlier than purchased", "shop_orders", "high",
          earlier_than("order_delivered_customer_date", "order_purchase_timestamp")),
    _rule("R008", "Product with 0 weight", "products", "medium", below("product_weight_g", 0, inclusive=True)),
    _rule("R009", "Product with missing category", "products", "low", is_missing("product_category_name")),
    _rule("R010", "Missing geolocation coordinates", "geolocation", "medium",
          any_missing("geolocation_lat", "geolocation_lng")),
    _rule("R011", "Seller without city/state", "sellers", "medium", any_missing("seller_city", "seller_state")),
    _rule("R012", "Customer without location", "customers", "medium",
          any_missing("customer_city", "customer_state")),
    _rule("R013", "Order item with null price", "order_items", "high",
          missing_or_below("price", 0, inclusive=True)),
    _rule("R014", "Payment with null value", "order_payments", "high", missing_or_below("payment_value", 0)),
    _rule("R015", "Missing first contact date", "leads_qualified", "low", is_missing("first_contact_date")),
    _rule("R016", "Closed lead without business type", "leads_closed", "low", is_missing("business_type")),
    _rule("R017", "Closed lead with empty revenue", "leads_closed", "medium",
          missing_or_below("declared_monthly_revenue", 0)),
)

# The documented example rule: missing amounts count as zero.
COALESCED_AMOUNT_RULE = _rule(
    "R018", "amount_non_negative", "customer_transactions", "medium", "COALESCE(amount, 0) < 0"
)


def shipped_rule(rule_id: str) -> Rule:
    for rule in (*SHIPPED_RULES, COALESCED_AMOUNT_RULE):
        if rule.rule_id == rule_id:
            return rule
    raise KeyError(rule_id)
