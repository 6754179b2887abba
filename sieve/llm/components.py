"""Connected components of a table of links, without gathering any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.store import keep


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the id is the smallest node.

    Each round gives a node the smallest label among itself and its
    neighbours, then follows that label to its own label, so long chains
    halve. Minima are combined before the shuffle and the joins have one row
    per node on one side, so a node with very many links can be split.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = keep(both, "links")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearest = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("label")
        )
        step = labels.select(F.col("node").alias("at"), F.col("label").alias("next"))
        moved = keep(
            nearest.join(step, F.col("label") == F.col("at")).select(
                "node", "before", F.least("label", "next").alias("label")
            ),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("label < before").isEmpty():
            return labels.withColumnRenamed("label", "component")
