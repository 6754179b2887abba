"""The rule registry: seeding, upserts and versioned storage.

Rules are data. A batch of rule rows is accepted row by row: a row without a
``rule_id`` is rejected, and an id that appears more than once in the same
batch is rejected with all its rows (which one was meant is unknowable).
Seeding takes the accepted rows as the registry; an upsert replaces the rows
of ids it carries and adds new ids. Each result is written as a new version,
and older versions stay readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.session import list_subdirs

REGISTRY_COLUMNS = (
    "rule_id",
    "rule_name",
    "table_name",
    "rule_sql",
    "severity",
    "predicate",
    "updated_at",
)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a batch; rejected rows carry a ``reason``."""
    counted = batch.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("rule_id")))
    reason = (
        F.when(F.col("rule_id").isNull(), F.lit("rule_id is null"))
        .when(F.col("_copies") > 1, F.lit("rule_id repeated within the batch"))
    )
    marked = counted.withColumn("reason", reason).drop("_copies")
    accepted = marked.where(F.col("reason").isNull()).drop("reason")
    rejected = marked.where(F.col("reason").isNotNull())
    return accepted, rejected


def seed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The registry seeded from its first batch, and the rejected rows."""
    return split_batch(batch)


def upsert(registry: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes: replace rows of known ids, add new ids."""
    accepted, rejected = split_batch(changes)
    kept = registry.join(accepted.select("rule_id"), "rule_id", "left_anti")
    return kept.unionByName(accepted), rejected


def batches(config: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split a rule history into the seed batch (before ``cutoff``) and later changes."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    return config.where(F.col("updated_at") < at), config.where(F.col("updated_at") >= at)


def current_registry(config: DataFrame, cutoff: str) -> DataFrame:
    """Seed from rows before ``cutoff`` and apply the later rows as one upsert."""
    seed_batch, change_batch = batches(config, cutoff)
    registry, _ = seed(seed_batch)
    registry, _ = upsert(registry, change_batch)
    return registry


class RegistryStore:
    """Registry versions kept as Parquet under one folder, partitioned by version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Stored version numbers, read from the partition folders (no data scan)."""
        names = list_subdirs(self.spark, self.path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def write(self, registry: DataFrame) -> int:
        """Store ``registry`` as the next version and return its number."""
        known = self.versions()
        version = (known[-1] + 1) if known else 1
        (
            registry.select(*REGISTRY_COLUMNS)
            .withColumn("version", F.lit(version))
            .write.mode("append")
            .partitionBy("version")
            .parquet(self.path)
        )
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """A stored version (the latest by default), without the version column."""
        if version is None:
            known = self.versions()
            if not known:
                raise FileNotFoundError(f"no registry stored at {self.path}")
            version = known[-1]
        data = self.spark.read.parquet(self.path)
        return data.where(F.col("version") == version).drop("version")


def registry_path(root: str) -> str:
    return os.path.join(root, "dq_rule_registry")
