"""Uniqueness and referential rules as skew-proof aggregations.

Both pre-aggregate before they shuffle. A uniqueness count is rows minus
distinct keys, which Spark plans as a map-side distinct on the key; a key
held by a third of all rows collapses to one row per partition before the
exchange. A referential count first folds the child to (key, rows) and the
parent to its distinct keys, so the anti-join moves one row per key, and a
hot key cannot overload one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surplus_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows minus distinct key tuples whose parts are all non-null."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("violation_count")
    )


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: child rows whose ``key`` matches no parent key (null keys never match)."""
    parent_key = parent_key or key
    child_keys = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parent_keys = (
        parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        .withColumn("_hit", F.lit(True))
    )
    # A left join with a match marker, not a left anti join: Catalyst would push
    # an anti join below the child's aggregation and give up the pre-aggregation.
    orphans = child_keys.join(parent_keys, "_k", "left").where(F.col("_hit").isNull())
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violation_count"))
