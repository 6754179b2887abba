"""A quality score learnt from labelled documents.

Statistics of a text are mapped to random Fourier features, whose inner
products approximate a Gaussian kernel. Ridge regression on them needs only
sums over the labelled rows, which partitions add up on their own. Isotonic
regression then turns raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.session import ship_package
from sieve.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-3
#: Raw scores are calibrated in this many steps.
STEPS = 500
#: Groups of byte values whose share of a text is a statistic of their own.
SIGNS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b"#*$%&|<>", b"!?", b".", b",;:", b"\"'()[]{}", b"/\\@=_-+~^`"]


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe a text; all are finite, also for an empty one."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    shares = [counts[list(group)].sum() / n for group in SIGNS]
    return [
        np.log1p(len(words)),
        np.log1p(len(lines)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        len(set(lines)) / max(len(lines), 1),
        counts[128:].sum() / n,
        *np.log1p(shares),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` of the whole text in place of the text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn("statistics", measure(F.col(text).cast("binary"))).drop(text)


@dataclass
class QualityModel:
    """Scores statistics between 0 and 1. Without training rows every score is 0.5."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) / self.scale @ self.directions + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(angles), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.shares)


def _isotonic(goods: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to goods / rows, by pooling neighbours."""
    pools: list[list[float]] = []
    for good, n in zip(goods, rows, strict=True):
        pools.append([good, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(count), good / n) for good, n, count in pools])


def train(rows: DataFrame, width: float = 3.0, seed: int = 7) -> QualityModel:
    """Fit on all rows of (statistics, label); label is 0 or 1.

    Only sums reach the driver: moments of the statistics, the normal
    equations (FEATURES squared) and counts per step of the raw score.
    """
    size = len(statistics(b""))
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    center, scale = np.zeros(size), np.ones(size)
    for at, mean, spread in moments:
        center[at], scale[at] = mean, spread or 1.0
    random = np.random.default_rng(seed)
    model = QualityModel(
        center,
        scale,
        random.normal(size=(size, FEATURES)) / width,
        random.uniform(0, 2 * np.pi, FEATURES),
        np.r_[np.zeros(FEATURES), 0.5],
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )
    if not moments:
        return model
    side = FEATURES + 1

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((side, side + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["statistics"]))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInPandas(equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = sums.orderBy("cell").toPandas()["value"].to_numpy().reshape(side, side + 1)
    penalty = RIDGE * table[-1, -2] * np.diag(np.r_[np.ones(FEATURES) / FEATURES, 0])
    model.weights = np.linalg.solve(table[:, :-1] + penalty, table[:, -1])

    @F.pandas_udf("int")
    def step(batch: pd.Series) -> pd.Series:
        return pd.Series(np.rint(model.raw(np.stack(batch)) * STEPS).astype("int32"))

    counts = rows.select(step("statistics").alias("step"), "label").groupBy("step")
    counts = counts.agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("step").toPandas()
    model.steps = counts["step"].to_numpy() / STEPS
    model.shares = _isotonic(counts["good"].to_numpy(dtype=float), counts["n"].to_numpy(dtype=float))
    return model


def scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score`` in place of its statistics."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(batch)) if len(batch) else [], dtype="float64")

    return measured.withColumn("score", score("statistics")).drop("statistics")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones.

    Null and empty texts are scored like others. Labels without a value or
    without a document are not used.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = keep(with_statistics(docs), "text-statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = measured.join(labels.where(~held_out & F.col("label").isNotNull()), "doc_id")
    model = train(keep(rows.select("statistics", F.col("label").cast("double").alias("label")), "labelled"))
    return scored(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
