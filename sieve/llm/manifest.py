"""A Merkle manifest of a dataset: proof that a row is what it was.

Every row is a leaf, hashed from its columns. The rows of a group (such as a
language) form a tree of their own, and the trees' roots, in the order of the
groups, form the last tree, whose root stands for the whole dataset.

Trees are built from aligned blocks of ``BLOCK`` nodes. A block keeps each of
its levels as one string of joined digests: the parents are the hashes of
fixed-width pieces of that string, and the siblings of a node are the pieces
left and right of it. The blocks' roots are the nodes of the next pass, until
one is left, so no step holds more than one block at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.ordering import with_position
from sieve.llm.store import keep

#: Characters of a digest in hex.
WIDE = 64

#: Children of an inner node; the last node of a level may have fewer.
ARITY = 2

#: Levels of a block, which holds ``ARITY ** LEVELS`` nodes.
LEVELS = 8
BLOCK = ARITY**LEVELS

PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 in hex over the columns' values as text, each with its length in bytes; null differs from empty."""
    value = lambda c: F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string"))
    return F.sha2(F.concat(*[F.coalesce(value(c), F.lit("-")) for c in columns]), 256)


def _parents(level: Column) -> Column:
    """The level above: the hash of every ``ARITY`` neighbouring digests, joined."""
    run = WIDE * ARITY
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of node ``at`` in its run, for each level below a block's root."""

    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(ARITY), height)).cast("int")
        place = node % ARITY
        left = F.substring(level, (node - place) * WIDE + 1, place * WIDE)
        right = F.substring(level, (node + 1) * WIDE + 1, (ARITY - 1 - place) * WIDE)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _blocks(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """(tree, block, levels) of ``nodes`` (tree, at, node); a tree of one node keeps that node as its root."""
    gathered = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "node"))), lambda x: x["node"]), "").alias("lowest")
    )
    rises = F.filter(F.array(*[F.lit(ARITY**i) for i in range(LEVELS)]), lambda held: held < F.col("size"))
    climb = F.aggregate(
        rises, F.array("lowest"), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    )
    return gathered.join(sizes, "tree").select("tree", "block", climb.alias("levels"))


def _forest(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lowest blocks of all trees with the path from each to its tree's root, and the roots.

    ``nodes`` holds (tree, at, node) with places from 0 on. Returns (tree,
    block, levels, path) and (tree, node).
    """
    passes = []
    while True:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
        blocks = keep(_blocks(nodes, sizes), "manifest-blocks")
        passes.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("at"), F.element_at("levels", -1).alias("node"))
        if blocks.where("block > 0").isEmpty():
            break
    placed = passes.pop().withColumn("path", F.array().cast(PATH))
    while passes:
        # Each node of the blocks above is the root of one block below.
        places = F.sequence(F.lit(0), (F.length(F.col("levels")[0]) / WIDE).cast("int") - 1)
        above = placed.select("tree", "block", "levels", "path", F.explode(places).alias("place")).select(
            "tree",
            (F.col("block") * BLOCK + F.col("place")).alias("block"),
            F.concat(_siblings(F.col("levels"), F.col("place")), "path").alias("path"),
        )
        placed = keep(passes.pop().join(above, ["tree", "block"]), "manifest-paths")
    return placed, nodes.select("tree", "node")


def write_manifest(docs: DataFrame, path: str, columns: Iterable[str], doc_id: str = "doc_id", group: str = "lang") -> str:
    """Write the manifest of ``docs`` to the new folder ``path``; returns the root.

    Rows of a group are ordered by id (null first, equal ids by digest) and
    groups by name (null first). Columns that are not named do not count. The
    root of an empty table is the hash of nothing.
    """
    spark = docs.sparkSession
    # Null is a group of its own and comes before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = keep(docs.select(F.col(doc_id).alias("id"), tree.alias("tree"), row_digest(columns).alias("leaf")), "manifest-leaves")
    order = [F.col("tree").asc(), F.col("id").asc_nulls_first(), F.col("leaf").asc()]
    placed = with_position(leaves, order)
    starts = placed.groupBy("tree").agg(F.min("position").alias("start"))
    entries = placed.join(starts, "tree").select("tree", (F.col("position") - F.col("start")).alias("at"), "id", "leaf")
    entries.write.parquet(os.path.join(path, "entries"))
    entries = spark.read.parquet(os.path.join(path, "entries"))

    blocks, subroots = _forest(entries.select("tree", "at", F.col("leaf").alias("node")))
    ranked = with_position(subroots, [F.col("tree").asc()]).withColumn("at", F.col("position") - 1)
    top, root = _forest(keep(ranked.select(F.lit("").alias("tree"), "at", "node"), "manifest-subroots"))
    root = (root.first() or {"node": _digest_of_nothing(spark)})["node"]
    places = F.col("at") % BLOCK
    upper = ranked.select(F.col("tree").alias("of"), F.col("node").alias("subroot"), "at").join(
        top.select("block", "levels", "path"), F.floor(F.col("at") / BLOCK) == F.col("block")
    )
    upper = upper.select(F.col("of").alias("tree"), "subroot", F.concat(_siblings(F.col("levels"), places), "path").alias("to_root"))
    whole = blocks.join(upper, "tree").select(
        "tree", "block", "levels", F.concat("path", "to_root").alias("path"), "subroot", F.lit(root).alias("root")
    )
    whole.write.parquet(os.path.join(path, "blocks"))
    return root


def _digest_of_nothing(spark: SparkSession) -> str:
    return spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def verify_rows(docs: DataFrame, path: str, columns: Iterable[str], doc_id: str = "doc_id") -> DataFrame:
    """Check the rows of ``docs`` against the manifest in ``path``, one result row per row it lists.

    Returns (id, leaf, subroot, root, siblings, folded_root, verified). The
    root is folded anew from the row as it is now and the siblings on record,
    and the row is verified if that gives the root on record. A row that is
    gone has no folded root and is not verified; rows whose id is not listed
    are left out. Of several rows with one id, a listed row is checked against
    the one it equals, or else against the one with the smallest digest.
    """
    spark = docs.sparkSession
    entries = spark.read.parquet(os.path.join(path, "entries"))
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    now = keep(docs.select(F.col(doc_id).alias("now_id"), row_digest(columns).alias("now")), "manifest-rows")
    same, other = now.distinct(), now.groupBy("now_id").agg(F.min("now").alias("other"))
    of = lambda rows: entries["id"].eqNullSafe(rows["now_id"])
    paired = (
        entries.join(same, of(same) & (F.col("leaf") == F.col("now")), "left").drop("now_id").join(other, of(other), "left")
    )
    row = F.struct("at", "id", "leaf", F.coalesce("now", "other").alias("now"))
    gathered = paired.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.collect_list(row).alias("rows"))

    def proven(x: Column) -> Column:
        siblings = F.concat(_siblings(F.col("levels"), x["at"] % BLOCK), "path")
        return F.struct(x["id"].alias("id"), x["leaf"].alias("leaf"), x["now"].alias("now"), siblings.alias("siblings"))

    rows = gathered.join(blocks, ["tree", "block"]).select("subroot", "root", F.inline(F.transform("rows", proven)))
    fold = F.aggregate("siblings", F.col("now"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    return rows.select("id", "leaf", "subroot", "root", "siblings", fold.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def proof_digest(siblings: Column) -> Column:
    """The hash of a row's siblings from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)
