"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Sources win blocks by the highest
quotients of their targets, and each source's blocks are shared out over its
shards the same way. A shard holds the source's documents in a seeded order,
laid out as a ring of words; its blocks are a run of the ring that starts at
a seeded place and goes round again when the source is repeated. So every
shard gives exactly its quota, whatever the sizes of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.llm.text import word_count
from sieve.sources.tables import read_table

#: Words in a block, and the least number of words in a shard.
BLOCK_WORDS = 64
SHARD_WORDS = 65_536
#: Shards grow with the corpus so that about this many hold all of it.
SHARDS = 100_000

RESULTS = ["size", "source_size", "target", "taken"]


def source_targets(
    sources: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``target`` words and a number ``source_no`` for each (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source; what a full source leaves over is shared again by weight. Sources
    fill up in the order of cap / weight, so the final level of words per unit
    of weight is the highest one met along that order.
    """
    turns = F.array(*[F.lit(int(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(turns, (F.col("source_no") - 1) % len(weights)))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.sum("cap").over(filling) + F.col("cap"))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(rest)).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")).cast("double"))
        .select("source", "source_size", "source_no", "target")
    )


def apportion(parties: DataFrame, votes: str, seats: Column, within: Sequence[str] = ()) -> DataFrame:
    """``parties`` with ``quota``: whole seats by Sainte-Laguë, within each group.

    A party's seat k has the quotient votes / (2k - 1), and the highest
    quotients win. Rounding the exact shares misses the total by at most half
    a seat per party, so only the quotients that near a share are ranked.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(group)), F.lit(0.0))
    near = F.ceil(share * F.count("*").over(group) / 2) + 1
    ranked = (
        parties.withColumn("_share", F.round(seats * share).cast("long"))
        .withColumn("_near", near.cast("long"))
        .withColumn("_sure", F.greatest(F.lit(0), F.col("_share") - F.col("_near")))
        .withColumn("_open", seats - F.sum("_sure").over(group))
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_share") + F.col("_near"))))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
    )
    order = group.orderBy(F.col("_quotient").desc(), *parties.columns)
    return (
        ranked.withColumn("_won", F.row_number().over(order) <= F.col("_open"))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.count_if("_won")).alias("quota"))
    )


def plan_mix(
    docs: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``docs``, which have a ``size`` in words, with RESULTS and ``pieces``.

    ``taken`` is how many words of the document the mix takes, repeats
    counted; ``pieces`` are the ranges of words they come from, one for each
    time round. Documents without words take no part and get 0; a null source
    is a source of its own; an empty table gives an empty plan. Rows that
    repeat are documents of their own.
    """
    docs = docs.drop(*RESULTS[1:], "pieces")
    key = F.xxhash64(F.col(doc_id), F.lit(seed))
    slim = docs.select(F.col(source).alias("source"), key.alias("key"), "size")
    totals = keep(slim.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    every = Window.partitionBy()
    per_shard = F.greatest(F.lit(SHARD_WORDS), F.sum("source_size").over(every) / SHARDS)
    blocks = F.round(F.sum("target").over(every) / BLOCK_WORDS).cast("long")
    targets = source_targets(totals, weights, share, most)
    targets = targets.withColumn("n_shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / per_shard)))
    quotas = apportion(targets.withColumn("blocks", blocks), "target", F.col("blocks"))
    sources = keep(quotas.drop("blocks").withColumnRenamed("source", "_source"), "mix-targets")

    def sharded(rows: DataFrame, name: str, key: Column) -> DataFrame:
        joined = rows.join(sources, F.col(name).eqNullSafe(F.col("_source")))
        return joined.withColumn("shard", F.pmod(key, F.col("n_shards"))).drop("_source", "n_shards")

    shards = (
        sharded(slim, "source", F.col("key"))
        .groupBy("source_no", "shard", F.col("quota").alias("source_blocks"))
        .agg(F.sum("size").alias("ring"))
    )
    shards = apportion(shards, "ring", F.col("source_blocks"), ["source_no"])
    run = F.least(F.col("quota") * BLOCK_WORDS, (most * F.col("ring")).cast("long"))
    ring = F.greatest(F.col("ring"), F.lit(1))
    shards = keep(
        shards.select(
            "source_no",
            "shard",
            F.floor(run / ring).alias("rounds"),
            (run % ring).alias("run"),
            F.pmod(F.xxhash64("source_no", "shard", F.lit(seed)), ring).alias("start"),
            "ring",
        ),
        "mix-shards",
    )
    in_order = Window.partitionBy("source_no", "shard").orderBy("_key", doc_id, "size")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    size, begin, end = F.col("size"), F.col("_end") - F.col("size"), F.col("_end")
    stop = F.col("start") + F.col("run")
    piece = lambda a, b: F.struct(a.cast("long").alias("begin"), b.cast("long").alias("end"))
    pieces = F.concat(
        F.array_repeat(piece(F.lit(0), size), F.col("rounds").cast("int")),
        F.array(
            piece(F.greatest(begin, F.col("start")) - begin, F.least(end, stop) - begin),
            piece(F.lit(0), F.least(end, stop - F.col("ring")) - begin),
        ),
    )
    return (
        sharded(docs.withColumn("_key", key), source, F.col("_key"))
        .drop("quota")
        .join(shards, ["source_no", "shard"])
        .withColumn("_end", F.sum("size").over(upto))
        .withColumn("pieces", F.filter(pieces, lambda p: p["end"] > p["begin"]))
        .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"]))
        .select(*docs.columns, "source_size", "target", "taken", "pieces")
    )


def mixed_texts(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each piece taken, cut to its words."""
    planned = plan_mix(docs.withColumn("size", word_count(F.col(text))), **options)
    # Parts that end with a word keep the white space between words as it is.
    parts = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    length = F.col("_piece.end") - F.col("_piece.begin")
    cut = F.array_join(F.slice(parts, (F.col("_piece.begin") + 1).cast("int"), length.cast("int")), "")
    return (
        planned.withColumn("_piece", F.explode("pieces"))
        .withColumn(text, F.when(length == F.col("size"), F.col(text)).otherwise(cut))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, folder, "documents")
    sizes = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return plan_mix(sizes).select("doc_id", *RESULTS)
