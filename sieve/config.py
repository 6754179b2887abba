"""Declared settings of a quality deployment.

These are plain values: the numeric type overlay of the source tables, the
freshness and completeness specifications, the null words of the CSV path
and the names of the monitored tables. Jobs take them as arguments, so a
deployment can pass its own; the defaults are the shipped configuration.
"""

from __future__ import annotations

from dataclasses import dataclass

# The source tables a quality run stages and checks, in load order.
SOURCE_TABLES = (
    "customer_transactions",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
)

# Tables that arrive as a CSV export; the others come from a database.
CSV_TABLES = frozenset({"customer_transactions"})

# Words the CSV path reads as missing (pandas' default NA values), plus the
# empty string. Matching is exact: no trimming, case as written.
CSV_NULL_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values a database source reads as missing: only the empty string.
DB_NULL_WORDS = ("",)

# Type overlay: the columns each table declares INTEGER or REAL. Rules read
# them as doubles; every other column stays text. Tables missing here are
# all text.
NUMERIC_OVERLAY: dict[str, tuple[str, ...]] = {
    "customer_transactions": ("amount",),
    "sellers": ("seller_zip_code_prefix",),
    "customers": ("customer_zip_code_prefix",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    "order_items": ("order_item_id", "price", "freight_value"),
    "order_payments": ("payment_sequential", "payment_installments", "payment_value"),
    "order_reviews": ("review_score",),
    "products": (
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "leads_closed": (
        "has_company",
        "has_gtin",
        "declared_product_catalog_size",
        "declared_monthly_revenue",
    ),
}


@dataclass(frozen=True)
class FreshnessSpec:
    """A table's time column must be at most ``sla_minutes`` old.

    Data whose latest time lies before ``expected_start`` (a date) is not
    judged: it is SKIPPED. ``expected_start`` None means never skipped.
    """

    table: str
    column: str
    sla_minutes: float
    expected_start: str | None


@dataclass(frozen=True)
class CompletenessSpec:
    """A table must hold at least ``min_rows`` rows."""

    table: str
    min_rows: int


# Shipped freshness specs: table, time column, SLA in minutes, expected start.
FRESHNESS_SPECS = (
    FreshnessSpec("customer_transactions", "transaction_date", 60, "2024-01-01"),
    FreshnessSpec("shop_orders", "order_purchase_timestamp", 60, "2022-01-01"),
    FreshnessSpec("order_reviews", "review_creation_date", 1440, "2022-01-01"),
)

# Shipped completeness specs: table and minimum row count.
COMPLETENESS_SPECS = (
    CompletenessSpec("customer_transactions", 200_000),
    CompletenessSpec("shop_orders", 100_000),
)

# Run time used when a job is called without one. Jobs must be replayable,
# so the default is a fixed instant (the close of the monitored period), not
# the wall clock; scheduled runs pass their own.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Registry rows written before this instant form the seed batch; later rows
# are applied to it as a batch of changes.
REGISTRY_SEED_CUTOFF = "2024-11-01 00:00:00"

# Severities that alert, compared exactly (case matters).
ALERT_SEVERITIES = ("high", "critical")


def run_id_for(as_of: str) -> str:
    """The run id of the hourly run at ``as_of``: 'run-' and the time."""
    return f"run-{as_of}"
