"""Numbering rows 1, 2, ... in a global order without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows
are range-partitioned and sorted by Spark (distributed), each row records its
partition and its index inside it, the result is checkpointed so that both
stay fixed, and a per-partition offset table (one row per partition, a proven
size bound) turns them into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import checkpoint


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (ties broken arbitrarily)."""
    marked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    marked = checkpoint(marked)
    offsets = (
        marked.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One row per partition of the sorted data: small by construction.
    local_index = F.col("_rowid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        marked.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local_index + F.lit(1))
        .drop("_part", "_rowid", "_offset")
    )
