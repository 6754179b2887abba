"""Quality rules as a short-circuit cascade.

Every text is measured, then judged by rules that each may reject it. A text
is rejected by the first rule that fires, so the order of the rules decides
how much work is done but never the verdict. The order comes from a sample:
each rule is timed and its rejections are counted there, and the rules run by
falling rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.llm.text import WORD, words
from sieve.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: Rows on which the rules are timed and their rejections counted. The sample
#: only decides the order of the rules; every row is judged by all of them.
SAMPLE_ROWS = 500


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the columns of MEASURES.

    A window of three words that occurs twice marks its words as repeated.
    Windows are compared by their 64-bit hashes, sorted with their positions,
    so a text of n words takes n log n steps whatever it repeats.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    step = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    step = step.withColumns({"_hashes": F.transform("_words", lambda word: F.xxhash64(word))})
    window = lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    whole = F.greatest(F.size("_hashes") - 2, F.lit(0))
    step = step.withColumns({"_windows": F.slice(F.transform("_hashes", window), F.lit(1), whole)})
    step = step.withColumns(
        {
            "_sorted": F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            )
        }
    )
    same = lambda x, at: F.coalesce(F.get("_sorted", at)["h"] == x["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, at: same(x, at - 1) | same(x, at + 1))
    step = step.withColumns({"_starts": F.sort_array(F.transform(repeated, lambda x: x["i"]))})
    # Each repeated window adds its three words less those the previous one covered.
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(3), at - acc["last"])).cast("long").alias("n"), at.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
        }
    ).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rules on a measured text; each column is true where the text is rejected.

    The limits leave room for every kind of ordinary prose: they name text
    that is mostly symbols, capitals, list marks or copied lines.
    """
    body = F.col(text)
    share = lambda pattern, limit: F.regexp_count(body, F.lit(pattern)) > limit * F.col("word_chars")
    return {
        "symbols": F.col("n_symbols") > 0.25 * F.col("n_words"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "copied_lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "capitals": share(r"\p{Lu}", 0.5),
        "few_letters": share(r"[^\p{L}\p{M}\x20\x09-\x0D]", 0.4),
        "cut_lines": F.regexp_count(body, F.lit(r"(?m)(\.\.\.|…)[\x20\t\r]*$")) > 0.3 * F.col("n_lines"),
    }


def rule_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """The rule names by falling rejections per second on ``sample`` (ties by name)."""
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``docs`` with MEASURES, ``base_failed`` and ``kept``.

    A null text counts as empty and is rejected, as is any text that has no
    words. Repeated rows are judged alike, an empty table gives an empty
    result, and columns of ``docs`` named like a result are replaced.
    """
    rules = dict(default_rules(text) if rules is None else rules)
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    sample = keep(_measured(docs.select(text).limit(sample_rows), text), "quality-sample")
    verdict = F.when(F.col("base_failed"), False)
    for name in rule_order(sample, rules):
        verdict = verdict.when(rules[name], False)
    judged = _measured(docs, text).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", verdict.otherwise(True))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", *MEASURES[:-1], "base_failed", "kept", "n_lines")
