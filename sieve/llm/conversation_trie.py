"""A prefix trie of conversations, peeled from its deepest turns up.

Every distinct sequence of first turns is a node. Work starts at the greatest
depth: the conversations that end there are merged with the nodes that are
left from one turn deeper, each node is complete and is given out, its last
turn is stripped, and what then has the same turns becomes one node of the
next depth. Nodes are found and added up in the same pass.

Conversations are sorted by their turns and dealt out in ranges, so nearly
all nodes lie within one range and are peeled there, however deep they are.
Only the few nodes on the edges of ranges are peeled across the cluster, one
depth at a time. Turns travel as digests, never as texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.llm.text import word_count
from sieve.session import ship_package

#: Conversation ids whose text is hashed as one piece span this many numbers.
ID_RUN = 1 << 16

#: Turns that a range of conversations holds on average.
RANGE_TURNS = 200_000

NOTHING = hashlib.sha256(b"").hexdigest()

#: What is known of a node before its children on other ranges are added.
NODE = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, ends_sha256 string"
)


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sequence of turns, from rows sorted by sequence and run of ids."""
    held, digest = {"sequence": None}, None
    for batch in batches:
        done = []
        for row in batch.to_dict("records"):
            if row["sequence"] == held["sequence"]:
                digest.update(b"," + row["ids"].encode())
                held["n_convs"] += row["n_convs"]
                continue
            if digest:
                done.append({**held, "ends_sha256": digest.hexdigest()})
            held, digest = row, hashlib.sha256(row["ids"].encode())
        if done:
            yield pd.DataFrame(done)
    if digest:
        yield pd.DataFrame([{**held, "ends_sha256": digest.hexdigest()}])


def _sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(turns, conv_id, n_convs, ends_sha256) of each distinct whole conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")), 256))
    turn = F.struct("turn", digest.alias("digest"), word_count(F.col("text")).alias("words"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long")).dropna(), allowMissingColumns=True)
    bare = lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))
    whole = rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), bare).alias("turns"))
    whole = whole.withColumn("sequence", F.sha2(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""), 256))
    runs = whole.groupBy("sequence", F.floor(F.col("conv_id") / ID_RUN).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.any_value("turns").alias("turns"),
    )
    sorted_runs = runs.repartition("sequence").sortWithinPartitions("sequence", "run")
    digests = F.transform("turns", lambda t: t["digest"]).alias("digests")
    lengths = F.transform("turns", lambda t: t["words"]).alias("words")
    schema = "sequence string, ids string, conv_id long, n_convs long, digests array<binary>, words array<long>, ends_sha256 string"
    found = sorted_runs.select("sequence", "ids", "conv_id", "n_convs", digests, lengths).mapInPandas(_ends, schema)
    return found.drop("sequence", "ids")


def _shared(a: Column, b: Column) -> Column:
    """How many first elements two different arrays share; -1 if either is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).otherwise(differs - 1).cast("int")


def _keys(digests: list[bytes]) -> list[bytes]:
    """The name of each prefix, from the empty one to the whole."""
    running = hashlib.sha256()
    keys = [running.digest()]
    for digest in digests:
        running.update(digest)
        keys.append(running.digest())
    return keys


def peel_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one range of sorted conversations; ``open`` ones may have children in other ranges.

    A closed node comes with its parent's smallest member if that is known.
    """
    paths = [_keys(digests) for digests in rows["digests"]]
    first, last = rows.iloc[0], rows.iloc[-1]
    edges = {*paths[0][: first["before"] + 1], *paths[-1][: last["after"] + 1]}
    ending: dict[int, list[int]] = {}
    for i, path in enumerate(paths):
        ending.setdefault(len(path) - 1, []).append(i)
    found, nodes = [], {}
    for depth in range(max(ending), -1, -1):
        for i in ending.get(depth, ()):
            node = nodes.setdefault(paths[i][depth], _new(i))
            node["ends_sha256"] = rows["ends_sha256"].iat[i]
            _join(node, rows["conv_id"].iat[i], rows["n_convs"].iat[i])
        above: dict[bytes, dict] = {}
        for key, node in nodes.items():
            path, words = paths[node["row"]], rows["words"].iat[node["row"]]
            node |= {"node": key, "depth": depth, "words": int(words[depth - 1]) if depth else 0, "open": key in edges}
            node["parent"] = path[depth - 1] if depth else None
            if not node["open"]:
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            for child in node.pop("children"):
                child["parent_conv_id"] = None if node["open"] else node["conv_id"]
            found.append(node)
            if depth:
                parent = above.setdefault(node["parent"], _new(node["row"]))
                if not node["open"]:
                    parent["children"].append(node)
                    _join(parent, node["conv_id"], node["n_convs"])
                    for name, more in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"])):
                        parent[name] += more
        nodes = above
    return pd.DataFrame(found)


def _new(row: int) -> dict:
    counts = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
    return counts | {"row": row, "children": []} | dict.fromkeys(("conv_id", "parent_conv_id", "ends_sha256"))


def _join(node: dict, conv_id: int, n_convs: int) -> None:
    node["conv_id"] = conv_id if node["conv_id"] is None else min(node["conv_id"], conv_id)
    node["n_convs"] += n_convs


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256): the smallest member of a node and of its
    parent, members, children, childless nodes below or at the node, the words
    that storing each shared turn once saves there, and the hash of the ids of
    the conversations that end at the node.

    Turns are ordered by ``turn`` (null first), then by content; a null role or
    text counts as empty. Rows without a conversation id are left out. ``ids``
    (conv_id) adds conversations that have no turns; without any conversation
    there is no node. A repeated row is a repeated turn.
    """
    spark = turns.sparkSession
    ship_package(spark)
    sequences = keep(_sequences(turns, ids), "trie-sequences")
    total = sequences.agg(F.sum(F.size("digests"))).first()[0] or 0
    ranges = total // RANGE_TURNS + spark.sparkContext.defaultParallelism
    ranged = keep(
        sequences.repartitionByRange(ranges, "digests").withColumn("part", F.spark_partition_id()), "trie-ranges"
    )
    # One row per range: where it meets its neighbours.
    beside = Window.orderBy("part")
    edges = ranged.groupBy("part").agg(F.min("digests").alias("low"), F.max("digests").alias("high"))
    edges = edges.select(
        "part",
        _shared(F.col("low"), F.lag("high").over(beside)).alias("before"),
        _shared(F.col("high"), F.lead("low").over(beside)).alias("after"),
    )
    schema = f"{NODE}, open boolean, parent_conv_id long"
    columns = [c.split()[0] for c in schema.split(", ")]

    def peel(rows: pd.DataFrame) -> pd.DataFrame:
        return peel_range(rows.sort_values("digests", key=lambda d: d.map(tuple), ignore_index=True))[columns]

    peeled = keep(ranged.join(edges, "part").groupBy("part").applyInPandas(peel, schema), "trie-nodes")
    edge_nodes = _peel_edges(peeled.where("open").drop("open", "parent_conv_id"))
    parents = edge_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    closed = peeled.where("NOT open").drop("open")
    nodes = closed.unionByName(edge_nodes, allowMissingColumns=True).join(parents, "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )


def _peel_edges(partial: DataFrame) -> DataFrame:
    """Complete nodes from their parts in several ranges, from the deepest up."""
    deepest = partial.agg(F.max("depth")).first()[0]
    complete = partial.limit(0)
    below = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = partial.where(F.col("depth") == depth)
        if below is not None:
            stripped = below.select(
                F.col("parent").alias("node"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens"
            )
            here = here.unionByName(stripped, allowMissingColumns=True)
        merged = here.groupBy("node").agg(
            F.max("parent").alias("parent"),
            F.lit(depth).cast("long").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).cast("long").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
            F.max("words").alias("words"),
            F.max("ends_sha256").alias("ends_sha256"),
        )
        own = (F.col("n_convs") - 1) * F.col("words")
        below = keep(merged.withColumn("saved_tokens", F.col("saved_tokens") + own), "trie-edges")
        complete = complete.unionByName(below)
    return complete
