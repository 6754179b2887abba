"""Exact duplicates found while documents stream in.

A streaming aggregation keeps one state row per digest of a normalised text:
the smallest document id, the file it lies in, and how many copies came so
far. The state never expires and lives on disk (RocksDB, with its checkpoint
in the state folder), so a later run over the same folder reads only new files
and still knows every text seen before. A shared digest is a hit, and the full
texts of hits are compared before anything counts as a copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.llm.text import normalized
from sieve.session import scratch_dir
from sieve.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def digest_state(
    spark: SparkSession, path: str, state_dir: str, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """(digest, first_id, located_in, copies) of all texts that ever came to ``path``.

    Files that an earlier run with the same ``state_dir`` has read are not
    read again.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Many small stores would each reserve disk for logs they never fill.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    changes = os.path.join(state_dir, "changes")
    # As a pattern, the path may name one file as well as a folder of files.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    # Files may be copied in with old times; without this, those a week older than the newest are skipped.
    stream = session.readStream.option("maxFileAge", "36500d")
    rows = stream.schema(spark.read.parquet(path).schema).parquet(pattern)
    groups = (
        rows.select(
            F.sha2(normalized(F.col(text)), 256).alias("digest"),
            F.struct(F.col(doc_id).alias("id"), F.col("_metadata.file_path").alias("file")).alias("at"),
        )
        .groupBy("digest")
        .agg(F.min("at").alias("first"), F.count("*").alias("copies"))
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch={number}"))

    (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
        .awaitTermination()
    )
    # A digest is written again whenever it changes: ids only fall, counts only grow.
    latest = spark.read.parquet(changes).groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    return latest.select("digest", F.col("first.id").alias("first_id"), F.col("first.file").alias("located_in"), "copies")


def exact_duplicates(
    spark: SparkSession, path: str, state_dir: str | None = None, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of the table at ``path``.

    Texts are equal if they are the same after each run of ASCII white space
    has become one space; null counts as empty. The smallest id of a group
    stays. Rows that repeat an id are all kept or all dropped with it. Columns
    beside the id and the text are not read.
    """
    docs = spark.read.parquet(path).select(F.col(doc_id).alias("doc_id"), normalized(F.col(text)).alias("body"))
    if docs.isEmpty():
        groups = docs.select(F.lit("").alias("digest"), F.col("doc_id").alias("first_id"), F.lit(0).cast("long").alias("copies"))
    else:
        groups = digest_state(spark, path, state_dir or scratch_dir(spark, "exact-state"), text, doc_id)
    groups = keep(groups.select("digest", "first_id", "copies"), "exact-groups")
    marked = keep(docs.select("doc_id", F.sha2("body", 256).alias("digest")).join(groups, "digest"), "exact-rows")

    # Full texts of hits: a row whose text differs from its keeper's only shares the digest.
    hits = marked.where("copies > 1 AND doc_id <> first_id").select("doc_id", "digest", "first_id")
    keepers = keep(hits.select(F.col("first_id").alias("doc_id")).distinct(), "exact-keepers")
    kept_text = docs.join(keepers, "doc_id").select(F.col("doc_id").alias("first_id"), F.col("body").alias("kept_body"))
    strays = docs.join(hits, "doc_id").join(kept_text, "first_id").where("body <> kept_body")
    alike = Window.partitionBy("digest", "body")
    strays = keep(
        strays.select("digest", "doc_id", F.min("doc_id").over(alike).alias("own_id"), F.count("*").over(alike).alias("own_copies")),
        "exact-strays",
    )
    lost = strays.groupBy("digest").agg(F.count("*").alias("lost"))
    return (
        marked.join(strays, ["digest", "doc_id"], "left")
        .join(lost, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("own_id", "first_id").alias("keep_id"),
            F.coalesce("own_copies", F.col("copies") - F.coalesce("lost", F.lit(0))).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.coalesce("own_id", "first_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(spark, table_path(folder, "documents"))
