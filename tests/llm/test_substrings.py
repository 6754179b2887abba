"""Removing repeated passages: parts of windows against a plain search, joined texts, and what is written on the way."""

import os
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from sieve.llm import substrings


def test_parts_follow_from_each_window_alone():
    rng = np.random.default_rng(1)
    for case in range(200):
        text = rng.integers(97, 97 + case % 4 + 1, int(rng.integers(50, 400))).astype(np.uint8).tobytes()
        if case % 5 == 0:
            text = text[: case % 17 + 2] * 30  # the same seeds again and again
        *_, begin, end = substrings.runs(text)
        _, _, seeds = substrings._pieces(text)
        _, begin, end = substrings.parts(text, np.stack([begin, end], axis=1))
        assert begin[0] == 0 and end[-1] == len(text) - 49 and (begin[1:] == end[:-1]).all()
        seed = np.array([i + seeds[i : i + 35].argmin() for i in range(len(text) - 49)])
        ahead = seed - np.arange(len(seed))
        for first, after in zip(begin, end, strict=True):
            assert len(set(seed[first:after])) == 1 and len(set(ahead[first:after] // substrings.PART)) == 1


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two letters or many, of which later ones hold pieces of earlier ones."""
    rng = np.random.default_rng(2)
    made = [b"", b"ab" * 40, b"x" * 49, b"x" * 50]
    for i in range(400):
        own = rng.integers(97, 99 if i % 50 == 0 else 123, int(rng.integers(0, 1500))).astype(np.uint8).tobytes()
        source = made[int(rng.integers(len(made)))]
        at = int(rng.integers(len(source) + 1))
        made.append(own + source[at : at + 2000] + own[: i % 60] + b"a footer that every one of these documents has at its very end")
    return made


def test_joined_texts_have_the_runs_of_single_ones(texts):
    *found, number = substrings._runs_of(texts)
    for i, text in enumerate(texts):
        seed, run, begin, end = substrings.runs(text)
        for mine, alone in zip(found, (seed, run, begin, end - begin), strict=True):
            assert mine[number == i].tolist() == alone.tolist()


def test_many_buckets_equal_brute_force_and_write_less_than_the_texts(spark, texts, monkeypatch):
    written = []

    def keep(df, label, keep=substrings.keep):
        kept = keep(df, label)
        written.extend(os.path.getsize(unquote(urlparse(file).path)) for file in kept.inputFiles())
        return kept

    monkeypatch.setattr(substrings, "keep", keep)
    monkeypatch.setattr(substrings, "BUCKET", 1 << 15, raising=False)
    seen, wanted = {}, {}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if seen.setdefault(text[at : at + 50], i) < i:
                gone[at : at + 50] = True
        wanted[i] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    rows = [(i, text.decode()) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: bytes(r.kept) for r in substrings.drop_repeated_passages(docs).collect()} == wanted
    assert sum(written) < sum(map(len, texts))
