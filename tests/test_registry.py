"""Rule registry: batch validation, seeding, upserts and stored versions."""

import datetime as dt

from sieve.operators.registry import REGISTRY_COLUMNS, RegistryStore, seed, split_batch, upsert

SCHEMA = ("rule_id string, rule_name string, table_name string, rule_sql string, severity string, "
          "predicate string, updated_at timestamp_ntz")


def _batch(spark, items):
    # Made-up rule rows for these tests.
    t = dt.datetime(2024, 7, 1)
    return spark.createDataFrame([(rid, name, "t", "q", "low", "x IS NULL", t) for rid, name in items], SCHEMA)


def test_null_and_repeated_ids_are_rejected_with_all_their_rows(spark):
    batch = _batch(spark, [("A", "a"), ("B", "b1"), ("B", "b2"), (None, "n"), ("b", "lower"), (" A", "space")])
    accepted, rejected = split_batch(batch)
    assert sorted(r.rule_id for r in accepted.collect()) == [" A", "A", "b"]
    reasons = sorted((r.rule_name, r.reason) for r in rejected.collect())
    assert reasons == [("b1", "rule_id repeated within the batch"), ("b2", "rule_id repeated within the batch"),
                       ("n", "rule_id is null")]


def test_upsert_replaces_known_ids_and_adds_new_ones(spark, scratch):
    registry, _ = seed(_batch(spark, [("A", "a"), ("B", "b")]))
    changes = _batch(spark, [("B", "b new"), ("C", "c"), ("D", "d1"), ("D", "d2")])
    updated, rejected = upsert(registry, changes)
    assert sorted((r.rule_id, r.rule_name) for r in updated.collect()) == [("A", "a"), ("B", "b new"), ("C", "c")]
    assert rejected.count() == 2
    store = RegistryStore(spark, f"{scratch}/registry")
    assert store.write(registry) == 1 and store.write(updated) == 2
    assert store.versions() == [1, 2]
    assert sorted(r.rule_name for r in store.read(1).collect()) == ["a", "b"]
    assert store.read().columns == list(REGISTRY_COLUMNS)
    assert store.read().count() == 3
