"""Near-duplicate documents by SimHash, found in a grid of segment counts.

A 64-bit fingerprint is embedded as the number of set bits in each two-bit
segment. Two fingerprints that differ in d bits lie at most d apart in that
space (Manhattan distance), which gives a cheap lower bound:

* The segments are split into blocks. If two points are at most d apart, all
  but d blocks agree, so both points fall into the same cell of a grid that
  leaves out some d blocks. One grid for each choice of d blocks finds every
  such pair.
* Pairs that share a cell are kept when their Manhattan distance is small
  enough, and only then are the fingerprints themselves compared.

Counts are written in unary inside a single long (0, 1, 2 as 00, 01, 11), so
the Manhattan distance is the number of differing bits of two longs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.components import components
from sieve.llm.store import keep
from sieve.session import ship_package
from sieve.sources.tables import read_table

SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are separated by ASCII white space and lower-cased in A-Z only. A
    bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        runs = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    table = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(table), 1 << 16):
        bits = np.unpackbits(table[at : at + (1 << 16)], axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(table), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> Column:
    """The SimHash of column ``text`` as a long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_batch(F.col(text).cast("binary"))


def segment_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, in unary within the same two bits."""
    upper = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grids(distance: int, points: int) -> list[int]:
    """A mask of segments for each grid; cells hold a few points if bits are even."""
    blocks = distance + 2
    while 1.5 * SEGMENTS * (blocks - distance) / blocks + 3 < math.log2(points + 1) and blocks < SEGMENTS:
        blocks += 1
    edges = [round(2 * SEGMENTS * 1.0 * i / blocks / 2) * 2 for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(sum(chosen)) for chosen in combinations(masks, blocks - distance)]


def close_pairs(points: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints ``bits`` at most ``distance`` bits apart."""
    grids = _grids(distance, points.count())
    cells = F.explode(
        F.array(*[F.struct(F.lit(i).alias("grid"), F.col("code").bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(grids)])
    )
    placed = points.select("bits", segment_counts(F.col("bits")).alias("code")).select("bits", "code", cells.alias("at"))
    side = lambda name: placed.select("at.grid", "at.cell", F.col("bits").alias(name), F.col("code").alias(f"{name}_code"))
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    return (
        side("a")
        .join(side("b"), ["grid", "cell"])
        .where(F.col("a") < F.col("b"))
        .where(apart("a_code", "b_code") <= distance)
        .where(apart("a", "b") <= distance)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(doc_id, bits, component_id): the group of near duplicates of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.
    Equal fingerprints are compared once, so copies cost nothing. Texts
    without words (null, empty, blank) share the fingerprint 0 and are linked
    like any others. Rows that repeat an id are one document in the links.
    """
    bits = fingerprints(docs, text, shingle)
    marked = keep(docs.select(F.col(doc_id).alias("doc_id"), bits.alias("bits")), "simhash")
    points = keep(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-points")
    pairs = close_pairs(points, distance)
    named = lambda name: points.select(F.col("bits").alias(name), F.col("first_id").alias(f"{name}_id"))
    links = pairs.join(named("a"), "a").join(named("b"), "b")
    groups = components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    points = points.join(groups, F.col("first_id") == F.col("node"), "left")
    points = keep(points.select("bits", F.coalesce("component", "first_id").alias("component_id")), "simhash-groups")
    return marked.join(points, "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select("doc_id", hexed.alias("fingerprint"), "component_id")
