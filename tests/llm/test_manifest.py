"""Manifests against a tree built row by row in plain Python."""

import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sieve.llm import manifest

COLUMNS = ("doc_id", "text", "lang")
SCHEMA = "doc_id long, text string, lang string, leaf string, block long"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _roots(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    key = lambda row: (row[0] is not None, row[0] or 0, _leaf(row))
    subroots = [_root([_leaf(r) for r in sorted(groups[g], key=key)]) for g in order]
    return dict(zip(order, subroots)), _root(subroots)


def _rows():
    # More rows than a block holds in one group, a group of one, null and empty names, repeated rows.
    rows = [(i, f"text {i}", "en", "x", 1) for i in range(manifest.BLOCK + 3)]
    rows += [(9000 + i, "é" * i, "", "x", 1) for i in range(5)] + [(9100, None, None, "x", 1), (9101, "", "z", "x", 1)]
    return [*rows, (9000, "", "", "x", 1), (None, "no id", "z", "x", 1), (None, "no id", "z", "x", 1), (9200, "long " * 90000, "z", "x", 1)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = os.path.join(tmp_path_factory.mktemp("manifest"), "m")
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    return docs, path, manifest.write_manifest(docs, path, COLUMNS)


def test_roots_equal_plain_tree(stored):
    docs, path, root = stored
    subroots, want = _roots(_rows())
    assert root == want
    found = manifest.verify_rows(docs, path, COLUMNS).collect()
    assert len(found) == len(_rows()) and all(r.verified and r.root == r.folded_root == want for r in found)
    assert {r.subroot for r in found} == set(subroots.values())
    assert sorted(r.leaf for r in found) == sorted(map(_leaf, _rows()))
    # Nine levels in the largest group, none in a group of one, and two above the four groups.
    assert {len(r.siblings) for r in found} == {9 + 2, 3 + 2, 2 + 2, 2}


def test_changed_and_missing_rows_are_found(stored):
    docs, path, _ = stored
    now = docs.where("doc_id IS NULL OR doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 8, "other").otherwise(F.col("text")))
    bad = manifest.verify_rows(now, path, COLUMNS).where("NOT verified").collect()
    assert {r.id: r.folded_root is None for r in bad} == {7: True, 8: False}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(scratch, "m")
    assert manifest.write_manifest(docs, path, COLUMNS) == _hash()
    assert manifest.verify_rows(docs, path, COLUMNS).count() == 0
