"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on everything the stage
before it kept. All but the last return the columns of ``documents``; every
result is written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import lines, mixing, packing, quality, simhash
from sieve.llm.store import keep
from sieve.sources.tables import read_table


#: Columns that a stage does not work on travel in one struct, so their names cannot clash with the stage's own.
OTHERS = "_other_columns"


def _narrow(docs: DataFrame, *needed: str) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*(others or [F.lit(0)])).alias(OTHERS))


def _whole(rows: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in needed else F.col(f"{OTHERS}.`{c}`") for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    # Written first: a filter pushed into the measures would compute them again.
    judged = keep(quality.judge_quality(_narrow(docs, "text")).select("text", OTHERS, "kept"), "judged")
    return _whole(judged.where("kept"), docs, "text")


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    needed = ("doc_id", "text")
    return _recounted(_whole(lines.drop_repeated_lines(_narrow(docs, *needed)), docs, *needed))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Documents without an id come after all others and are told apart by their texts.
    """
    needed = ("doc_id", "text")
    rows = _narrow(docs, *needed)
    nameless = F.col("doc_id").isNull()
    rows = rows.where(~nameless).union(rows.where(nameless).dropDuplicates(["text"]))
    key = F.struct(nameless.alias("nameless"), "doc_id", F.when(nameless, F.xxhash64("text")).alias("text_hash"))
    keyed = rows.withColumn("key", key)
    groups = simhash.near_duplicates(keyed, doc_id="key", shingle=3, distance=3)
    first = keep(groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct(), "kept-documents")
    # The ids grow with the documents: the join is the same at every size.
    return _whole(keyed.join(first.hint("merge"), "key", "left_semi"), docs, *needed)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources: texts come up to twice, or in part, as their source's share needs."""
    needed = ("doc_id", "text", "source")
    return _recounted(_whole(mixing.mixed_texts(_narrow(docs, *needed)), docs, *needed))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("lines", own_lines),
    ("near duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences made from the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
