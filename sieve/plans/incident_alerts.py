"""Alerts on monitored tables that turn stale or too small, and on their recovery.

A lasting failure is announced once, not every hour. Notices are recorded
before the run's results, and every run puts those that are missing into the
outbox. So a notice whose write failed stays due, and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.config import DEFAULT_AS_OF, run_id_for
from sieve.functions.times import ts_literal
from sieve.operators.alerts import with_payload
from sieve.operators.logs import CHECK_NOTICES, COMPLETENESS_LOG, FRESHNESS_LOG, OUTBOX, LogStore
from sieve.plans.history import incidents
from sieve.plans.runs import observation_rows, observe, open_store

FAILED, RECOVERED = "FAILED", "RECOVERED"


def check_events(freshness: DataFrame, completeness: DataFrame, store: LogStore, as_of: str) -> DataFrame:
    """A run's results with the incident that each of them starts, continues or ends.

    ``freshness`` and ``completeness`` are the run's log rows. Earlier results
    come from the logs; rows of the same or a later time there do not count.
    """
    now = ts_literal(as_of)
    known = [
        store.read(name).where(F.col("check_time") < now).unionByName(rows)
        for name, rows in ((FRESHNESS_LOG, freshness), (COMPLETENESS_LOG, completeness))
    ]
    current = incidents(*known).where((F.col("last_failed_at") == now) | (F.col("ended_at") == now))
    results = freshness.select(
        F.lit("freshness").alias("check_kind"), "table_name", "column_name", "status", F.col("delay_minutes").alias("measure")
    ).unionByName(
        completeness.select(
            F.lit("completeness").alias("check_kind"), "table_name", F.lit(None).cast("string").alias("column_name"),
            "status", F.col("row_count").cast("double").alias("measure"),
        )
    )
    r, i = results.alias("r"), current.alias("i")
    same = (
        (F.col("r.check_kind") == F.col("i.check_kind"))
        & (F.col("r.table_name") == F.col("i.table_name"))
        & F.col("r.column_name").eqNullSafe(F.col("i.column_name"))
    )
    event = F.when(F.col("i.ended_at") == now, RECOVERED).when(F.col("i.started_at") == now, FAILED)
    return r.join(i, same, "left").select("r.*", event.alias("event"), F.col("i.started_at").alias("failing_since"))


def notices(events: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """One outbox row per event; its id follows from the run and what was checked."""
    what = F.concat_ws(".", "table_name", "column_name")
    since = F.date_format("failing_since", "yyyy-MM-dd HH:mm:ss")
    message = F.concat(F.col("event"), F.lit(": "), F.col("check_kind"), F.lit(" of "), what, F.lit(", failing since "), since)
    key = F.sha2(F.concat_ws("\n", F.lit(run_id), "check_kind", what), 256)
    found = events.where("event IS NOT NULL").select(
        key.alias("digest_id"), ts_literal(as_of).alias("alert_time"), message.alias("message")
    )
    return with_payload(found).withColumn("check_date", F.to_date("alert_time"))


def record_and_announce(store: LogStore, rows: dict[str, DataFrame], run_id: str, as_of: str) -> DataFrame:
    """Append a run's results to their logs and the notices they cause to the outbox; returns the results' events."""
    found = check_events(rows[FRESHNESS_LOG], rows[COMPLETENESS_LOG], store, as_of)
    # One row per check: held here, so that the appends below cannot change the answer.
    events = store.spark.createDataFrame(found.collect(), found.schema)
    store.append(CHECK_NOTICES, notices(events, run_id, as_of))
    for name, results in rows.items():
        store.append(name, results)
    store.append(OUTBOX, store.read(CHECK_NOTICES).join(store.read(OUTBOX), "digest_id", "left_anti"))
    return events


def check_alert_run(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Check the monitored tables, log the results, and announce failures that began or ended.

    Returns every result with its event and, where a failure is meant, its start.
    """
    run_id = run_id or run_id_for(as_of)
    store = open_store(spark, folder, state_dir, logs=(FRESHNESS_LOG, COMPLETENESS_LOG))
    rows = observation_rows(observe(spark, folder, as_of), run_id, as_of)
    events = record_and_announce(store, rows, run_id, as_of)
    return events.select("check_kind", "table_name", "status", "measure", "event", "failing_since")
