"""Which columns hold values of which other columns.

Tables are folded to one row per column and value, then to one row per set of
columns that have a value in common. All pairs of columns are read off those
sets, so pairs are never made per value or per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of two tables that share a value, compared as text.

    (from_table, from_column, to_table, to_column, distinct_values,
    found_values, unmatched_rows). Nulls are no values. All counts are exact.
    """
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    number = {name: i for i, name in enumerate(names)}

    def cells(table: str, df: DataFrame) -> DataFrame:
        pairs = [
            F.struct(F.lit(number[table, c]).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns
        ]
        return df.select(F.inline(F.array(*pairs))).where("value IS NOT NULL")

    values = reduce(DataFrame.union, [cells(table, df) for table, df in tables.items()])
    values = values.groupBy("value", "column").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per column.
    holders = values.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("column", "n"))).alias("holders"))
    alike = (
        holders.select(F.col("holders.column").alias("columns"), F.inline("holders"))
        .groupBy("columns", "column")
        .agg(F.count(F.lit(1)).alias("found"), F.sum("n").alias("rows"))
    )
    pairs = (
        alike.select("column", "found", "rows", F.explode("columns").alias("other"))
        .groupBy("column", "other")
        .agg(F.sum("found").alias("found"), F.sum("rows").alias("rows"))
    )
    # A column paired with itself has all of its values. One row per pair of columns at most, so small.
    by_column = pairs.groupBy("column").agg(
        F.max(F.when(F.col("column") == F.col("other"), F.struct("found", "rows"))).alias("all"),
        F.collect_list(F.struct("other", "found", "rows")).alias("others"),
    )
    name = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names])
    return (
        by_column.select("column", "all", F.inline("others"))
        .select(name[F.col("column")].alias("source"), name[F.col("other")].alias("target"), "all", "found", "rows")
        .where("source.table != target.table")
        .select(
            F.col("source.table").alias("from_table"),
            F.col("source.column").alias("from_column"),
            F.col("target.table").alias("to_table"),
            F.col("target.column").alias("to_column"),
            F.col("all.found").alias("distinct_values"),
            F.col("found").alias("found_values"),
            (F.col("all.rows") - F.col("rows")).alias("unmatched_rows"),
        )
    )
