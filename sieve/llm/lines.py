"""Dropping lines that repeat across documents, found as log templates.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words, where a word with a digit counts as a variable field. A
line with too many such fields to have a template recurs only as a whole. In
each leaf, the words of a line that most documents have at the same place are
fixed and its rarest ones are variable; the fixed words make the line's
template. Only the order of a line's own words counts, so a template is found
alike in few and in many documents. A template that recurs across documents is
boilerplate, and so is a line that two documents have word for word: the
document with the smallest id keeps its lines, all others lose theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sieve.llm.store import keep
from sieve.llm.text import words
from sieve.session import ship_package
from sieve.sources.tables import read_table

#: Leading words that lead to a leaf.
DEPTH = 3
#: Documents that must share a template whose words vary; two are enough for a line of LONG words.
MIN_DOCS = 3
LONG = 50
#: Share of a line's words that are fixed; words as frequent as the last of them are fixed too.
MIN_FIXED = 0.8

DIGIT = re.compile(rb"\d")
MASK = b"<*>"
KEY = ["doc_id", "text_hash"]


def _lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(doc_id, text_hash, line_no, size, own, leaf, body, line) of every line with at least DEPTH words.

    ``line`` has its variable fields masked, unless they are too many for a
    template: then the line has a leaf of its own. ``own`` is a hash of its
    ``size`` words as they are, ``leaf`` and ``body`` are hashes of its way
    through the tree and of all its words, masked.
    """
    slim = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).cast("binary").alias("text")
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_hash, body in zip(batch["doc_id"].tolist(), batch["text_hash"], batch["text"], strict=True):
                for number, line in enumerate((body or b"").split(b"\n")):
                    found = line.split()
                    if len(found) < DEPTH:
                        continue
                    own = b" ".join(found)
                    lead = found[:DEPTH]
                    if DIGIT.search(line):
                        masked = [MASK if DIGIT.search(word) else word for word in found]
                        if len(found) - masked.count(MASK) >= MIN_FIXED * len(found):
                            found, lead = masked, masked[:DEPTH]
                        else:
                            lead = found
                    line = b" ".join(found)
                    lead = b"%d %b" % (len(found), b" ".join(lead))
                    hashes = (xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in (own, lead, line))
                    rows.append((key, text_hash, number, len(found), *hashes, line))
            yield pd.DataFrame(rows, columns=[*KEY, "line_no", "size", "own", "leaf", "body", "line"])

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(
        split, f"doc_id {id_type}, text_hash long, line_no int, size int, own long, leaf long, body long, line binary"
    ).withColumn("line", F.col("line").cast("string"))


def _enough(docs: str) -> Column:
    """Whether so many documents make a template of ``size`` words recur."""
    return F.col(docs) >= F.when(F.col("size") >= LONG, 2).otherwise(MIN_DOCS)


def _copied_lines(places: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no) of the lines that a document with a smaller id has word for word."""
    # Counted first, since most lines come once and need no comparison of ids.
    often = places.groupBy("own").agg(F.count("*").alias("n")).where("n > 1").select("own")
    hits = keep(places.join(often, "own").select(*KEY, "line_no", "own"), "line-copies")
    first = hits.groupBy("own").agg(F.min(F.struct(*KEY)).alias("first"))
    return hits.join(first, "own").where(F.struct(*KEY) != F.col("first")).select(*KEY, "line_no")


def repeated_lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(doc_id, text_hash, lines): the numbers of the lines each document loses.

    Only leaves that enough lines reach can hold a recurring template, and only
    different lines need one, so words are looked at in those leaves alone, and
    once for equal lines.
    """
    lines = _lines(docs, text, doc_id)
    places = keep(lines.select(*KEY, "line_no", "size", "own", "leaf", "body"), "lines")
    reached = places.groupBy("leaf", "size").agg(F.count("*").alias("n"), (F.min("own") != F.max("own")).alias("differ"))
    leaves = keep(reached.where(_enough("n") & F.col("differ")).select("leaf"), "line-leaves")
    shared = places.join(leaves, "leaf")
    copies = keep(
        shared.select("leaf", "body", *KEY).distinct().groupBy("leaf", "body").agg(F.count("*").alias("docs")),
        "line-kinds",
    )
    # One row for each different line of a shared leaf.
    kinds = lines.join(leaves, "leaf").select("leaf", "body", "line").distinct().join(copies, ["leaf", "body"])
    at_place = keep(
        kinds.withColumn("found", words(F.col("line")))
        .select("leaf", "body", "docs", F.size("found").alias("size"), F.posexplode("found").alias("place", "word"))
        .where(F.col("word") != MASK.decode())
        .select("leaf", "body", "docs", "size", F.xxhash64("place", "word").alias("word")),
        "line-words",
    )
    fixed = at_place.groupBy("leaf", "size", "word").agg(F.sum("docs").alias("n")).where(_enough("n")).drop("size")
    ranked = (
        at_place.join(fixed, ["leaf", "word"], "left")
        .groupBy("leaf", "body")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "word"))), asc=False).alias("ranked"),
            F.ceil(MIN_FIXED * F.first("size")).cast("int").alias("needed"),
        )
        .where(F.size("ranked") >= F.col("needed"))
        .withColumn("least", F.element_at("ranked", F.col("needed"))["n"])
    )
    template = ranked.select(
        "leaf",
        "body",
        F.aggregate(
            "ranked",
            F.lit(0).cast("long"),
            lambda mixed, x: F.when(x["n"] >= F.col("least"), mixed.bitwiseXOR(x["word"])).otherwise(mixed),
        ).alias("template"),
    )
    found = keep(shared.join(template, ["leaf", "body"]).select(*KEY, "line_no", "size", "leaf", "template"), "line-templates")
    recurring = (
        found.select("leaf", "size", "template", *KEY)
        .distinct()
        .groupBy("leaf", "size", "template")
        .agg(F.count("*").alias("docs"), F.min(F.struct(*KEY)).alias("first"))
        .where(_enough("docs"))
        .drop("size")
    )
    repeated = found.join(recurring, ["leaf", "template"]).where(F.struct(*KEY) != F.col("first")).select(*KEY, "line_no")
    # Equal lines share their template, so the document that keeps it keeps one of them.
    return repeated.union(_copied_lines(places)).groupBy(*KEY).agg(F.collect_set("line_no").alias("lines"))


@F.pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    def cut(text: str | None, numbers) -> str | None:
        if numbers is None or text is None:
            return text
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    for texts, lines in batches:
        yield pd.Series([cut(t, n) for t, n in zip(texts, lines, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that recur across documents, and ``lines_dropped``.

    Every row stays; a document may be left with an empty text. Lines of fewer
    than DEPTH words never go. A null text stays null. Rows that repeat both id
    and text are one document and stay alike. A column named ``lines_dropped``
    is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lines_dropped")
    gone = keep(repeated_lines(docs, text, doc_id), "line-drops")
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "lines")
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(text)) == F.col("_hash"))
    joined = docs.join(gone, same, "left").drop("_id", "_hash")
    return (
        joined.withColumn(text, F.when(F.col("lines").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("lines"))))
        .withColumn("lines_dropped", F.coalesce(F.size("lines"), F.lit(0)).cast("long"))
        .select(*docs.columns, "lines_dropped")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_dropped", "text")
