"""A quality run restarted after any step leaves the logs as one uninterrupted run would."""

import pytest

from sieve.operators.logs import COMPLETENESS_LOG, FRESHNESS_LOG, OUTBOX, VIOLATIONS_LOG
from sieve.plans.runs import HISTORY_LOGS, RunInterrupted, open_store, quality_run_outcome
from sieve.sources.tables import read_table, read_tables
from sieve.config import SOURCE_TABLES
from tests.conftest import data_dir

AS_OF = "2025-01-01 00:00:00"
RUN = "run-2025-01-01 00:00:00"


@pytest.mark.parametrize("stop", [FRESHNESS_LOG, COMPLETENESS_LOG, VIOLATIONS_LOG, OUTBOX])
def test_restart_after_any_step(spark, scratch, stop):
    folder = data_dir("sf0.001")
    store = open_store(spark, folder, scratch)
    raw = read_tables(spark, folder, SOURCE_TABLES)
    config = read_table(spark, folder, "dq_rule_config")
    before = {name: store.read(name).count() for name in HISTORY_LOGS}
    with pytest.raises(RunInterrupted):
        quality_run_outcome(spark, raw, config, store, AS_OF, RUN, stop_after=stop)
    outcome = quality_run_outcome(spark, raw, config, store, AS_OF, RUN)
    failed = sum(1 for r in outcome.rule_results.values() if r.status == "FAIL")
    day = AS_OF[:10]
    assert store.rows_for_run(FRESHNESS_LOG, RUN, day).count() == 3
    assert store.rows_for_run(COMPLETENESS_LOG, RUN, day).count() == 2
    assert store.rows_for_run(VIOLATIONS_LOG, RUN, day).count() == failed
    after = {name: store.read(name).count() for name in HISTORY_LOGS}
    assert after == {
        FRESHNESS_LOG: before[FRESHNESS_LOG] + 3,
        COMPLETENESS_LOG: before[COMPLETENESS_LOG] + 2,
        VIOLATIONS_LOG: before[VIOLATIONS_LOG] + failed,
    }
    # At most one digest, and nothing is pending afterwards.
    assert store.read(OUTBOX).count() == 1
    pending = store.violations_view().where("severity IN ('high', 'critical') AND NOT alert_sent")
    assert pending.count() == 0


def test_first_run_without_earlier_logs(spark, scratch):
    import os
    import shutil

    source = data_dir("sf0.001")
    folder = os.path.join(scratch, "sources")
    os.makedirs(folder)
    for name in (*SOURCE_TABLES, "dq_rule_config"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    store = open_store(spark, folder, os.path.join(scratch, "state"))
    outcome = quality_run_outcome(
        spark, read_tables(spark, folder, SOURCE_TABLES), read_table(spark, folder, "dq_rule_config"), store, AS_OF, RUN
    )
    failed = sum(1 for r in outcome.rule_results.values() if r.status == "FAIL")
    assert store.read(FRESHNESS_LOG).count() == 3
    assert store.read(VIOLATIONS_LOG).count() == failed
    assert store.read(OUTBOX).count() == 1


def test_state_folder_as_input_is_not_read_twice(spark, scratch):
    import os
    import shutil

    source = data_dir("sf0.001")
    folder = os.path.join(scratch, "state")
    os.makedirs(folder)
    for name in (*SOURCE_TABLES, "dq_rule_config"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    raw, config = read_tables(spark, folder, SOURCE_TABLES), read_table(spark, folder, "dq_rule_config")
    quality_run_outcome(spark, raw, config, open_store(spark, folder, folder), AS_OF, RUN)
    again = open_store(spark, folder, folder)
    assert again.read(FRESHNESS_LOG).count() == 3
    quality_run_outcome(spark, raw, config, again, AS_OF, RUN)
    assert open_store(spark, folder, folder).read(FRESHNESS_LOG).count() == 3


def test_quality_run_can_use_a_stored_registry_version(spark, scratch):
    import os

    from sieve.plans.rules import rule_upsert
    from sieve.plans.runs import quality_run

    folder = data_dir("sf0.001")
    registry_root = os.path.join(scratch, "registry")
    stored = {r.rule_id for r in rule_upsert(spark, folder, state_dir=registry_root).collect()}
    results = quality_run(spark, folder, state_dir=os.path.join(scratch, "state"), registry_dir=registry_root)
    assert {r.rule_id for r in results.collect()} == stored
