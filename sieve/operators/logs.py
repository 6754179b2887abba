"""Append-only result logs with replay-safe appends.

Each run's freshness results, completeness results and violated rules are
recorded in logs: Parquet folders partitioned by ``check_date``, so look-back
reports prune whole days. An append first looks up the keys the run already
wrote (a pruned, pushed-down read of that day's rows for the run id). The
missing rows become one file whose name follows from the run id, put in place
by a rename. So a repeated run never duplicates a row, and of two runs with
one id that append at the same time, one finds the other's file in its place.

Parquet has no UPDATE. Alert delivery is therefore recorded in separate logs:
which violations a digest covers is stored before it is sent, the digest
itself in the outbox, and an acknowledgement of each covered row after it was
delivered. A violation counts as sent when its stored flag is true or an
acknowledgement names its run, rule and time.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sieve.config import ALERT_SEVERITIES
from sieve.functions.schemas import flat_schema
from sieve.session import path_exists, publish_file
from sieve.sources.tables import read_table

FRESHNESS_LOG = "dq_freshness_log"
COMPLETENESS_LOG = "dq_completeness_log"
VIOLATIONS_LOG = "dq_violations"
ACKS_LOG = "alert_acks"
OUTBOX = "alert_outbox"
DIGEST_ROWS = "alert_digest_rows"
CAST_FAILURES_LOG = "dq_cast_failures"
RULE_ERRORS_LOG = "dq_rule_errors"
CHECK_NOTICES = "check_notices"

SCHEMAS = {
    FRESHNESS_LOG: flat_schema(
        "run_id string, table_name string, column_name string, last_updated timestamp_ntz, "
        "check_time timestamp_ntz, status string, delay_minutes double, check_date date"
    ),
    COMPLETENESS_LOG: flat_schema(
        "run_id string, table_name string, row_count bigint, expected_min_rows bigint, "
        "check_time timestamp_ntz, status string, check_date date"
    ),
    VIOLATIONS_LOG: flat_schema(
        "run_id string, rule_id string, rule_name string, table_name string, rule_sql string, "
        "severity string, violation_count bigint, check_time timestamp_ntz, "
        "alert_sent boolean, check_date date"
    ),
    ACKS_LOG: flat_schema(
        "run_id string, rule_id string, check_time timestamp_ntz, alert_time timestamp_ntz, "
        "acked_at timestamp_ntz, check_date date"
    ),
    OUTBOX: flat_schema(
        "digest_id string, alert_time timestamp_ntz, message string, payload string, check_date date"
    ),
    CHECK_NOTICES: flat_schema(
        "digest_id string, alert_time timestamp_ntz, message string, payload string, check_date date"
    ),
    DIGEST_ROWS: flat_schema(
        "digest_id string, run_id string, rule_id string, check_time timestamp_ntz, check_date date"
    ),
    CAST_FAILURES_LOG: flat_schema(
        "run_id string, table_name string, column_name string, bad_count bigint, "
        "check_time timestamp_ntz, check_date date"
    ),
    RULE_ERRORS_LOG: flat_schema(
        "run_id string, rule_id string, table_name string, error string, "
        "check_time timestamp_ntz, check_date date"
    ),
}

# The columns that identify a row of a run: a replay must not write them twice.
RUN_KEYS = {
    FRESHNESS_LOG: ("run_id", "table_name", "column_name"),
    COMPLETENESS_LOG: ("run_id", "table_name"),
    VIOLATIONS_LOG: ("run_id", "rule_id"),
    ACKS_LOG: ("run_id", "rule_id", "check_time"),
    OUTBOX: ("digest_id",),
    CHECK_NOTICES: ("digest_id",),
    DIGEST_ROWS: ("digest_id", "run_id", "rule_id", "check_time"),
    CAST_FAILURES_LOG: ("run_id", "table_name", "column_name"),
    RULE_ERRORS_LOG: ("run_id", "rule_id"),
}


class LogStore:
    """The engine's state folder: the three logs, acknowledgements and the outbox.

    A log may also have a read-only *history*: rows an earlier system (or an
    earlier store) recorded; columns it lacks are null. Logs are append-only, so the log is exactly the
    history followed by the rows appended here; reads union the two and
    nothing is ever copied or rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, history: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.history = {
            name: df.select(
                *[
                    (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in SCHEMAS[name].fields
                ]
            )
            for name, df in (history or {}).items()
        }

    def path(self, name: str) -> str:
        """Logs use the same layout as any table folder: ``<root>/<name>.parquet``."""
        return os.path.join(self.root, f"{name}.parquet")

    def exists(self, name: str) -> bool:
        return name in self.history or self._written(name)

    def _written(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The whole log; an empty frame of its schema when it was never written."""
        schema = SCHEMAS[name]
        parts = []
        if name in self.history:
            parts.append(self.history[name])
        if self._written(name):
            parts.append(self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def written_keys(self, name: str, days: list, runs: list) -> set[tuple]:
        """Run keys already in the log for the given days and run ids (a pruned read)."""
        keys = list(RUN_KEYS[name])
        if not self.exists(name):
            return set()
        # Only this run's keys come back: at most one per spec or rule.
        found = (
            self.read(name)
            .where((F.col("check_date").isin(days) | F.col("check_date").isNull()) & F.col(keys[0]).isin(runs))
            .select(*keys)
            .distinct()
            .collect()
        )
        return {tuple(r) for r in found}

    def append(self, name: str, rows: DataFrame) -> int:
        """Append the rows not yet written for their run; returns how many were written.

        ``rows`` holds one run's results (a handful of rows per spec or rule),
        so they are collected once to fix them before the single write.
        """
        schema = SCHEMAS[name]
        runs: dict[tuple, list[Row]] = {}
        for row in rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).collect():
            runs.setdefault((row[RUN_KEYS[name][0]], row["check_date"]), []).append(row)
        return sum(self._append_run(name, run, day, found) for (run, day), found in runs.items())

    def _append_run(self, name: str, run: str, day, rows: list[Row]) -> int:
        keys = RUN_KEYS[name]
        folder = os.path.join(self.path(name), f"check_date={day or '__HIVE_DEFAULT_PARTITION__'}")
        stem = hashlib.sha256(str(run).encode()).hexdigest()[:20]
        while True:
            written = self.written_keys(name, [day], [run])
            fresh = [r for r in rows if tuple(r[k] for k in keys) not in written]
            if not fresh:
                return 0
            # The next free name of this run: whoever comes second looks again at what is missing.
            part = 0
            while path_exists(self.spark, os.path.join(folder, f"run-{stem}-{part}.parquet")):
                part += 1
            frame = self.spark.createDataFrame(fresh, SCHEMAS[name]).drop("check_date")
            if publish_file(frame, folder, f"run-{stem}-{part}.parquet"):
                return len(fresh)

    def append_frame(self, name: str, rows: DataFrame) -> None:
        """Append rows whose run key is new, without bringing them to the driver.

        For inputs that grow with the data (such as acknowledgements of a long
        backlog): the already-written keys of the same days are removed with an
        anti-join and the rest is written by the executors.
        """
        schema = SCHEMAS[name]
        keys = list(RUN_KEYS[name])
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).distinct()
        if self.exists(name):
            days = typed.select("check_date").distinct()
            written = self.read(name).join(days, "check_date", "left_semi").select(*keys).distinct()
            typed = typed.join(written, keys, "left_anti")
        typed.write.mode("append").partitionBy("check_date").parquet(self.path(name))

    def compacted(self, new_root: str, partitions: int | None = None) -> LogStore:
        """Rewrite every log (history and appends) into a new state folder.

        Hourly appends leave one small file per log and run; this writes each
        log range-partitioned on (check_date, its time column), so each day
        becomes a few large files and a heavy day is still split across
        tasks. The old folder is left as it is for a retention policy to
        remove; point readers at the returned store.
        """
        for name, schema in SCHEMAS.items():
            if not self.exists(name):
                continue
            time_column = next(c for c in ("check_time", "alert_time") if c in schema.fieldNames())
            rows = self.read(name)
            ordered = (
                rows.repartitionByRange(partitions, "check_date", time_column)
                if partitions
                else rows.repartitionByRange("check_date", time_column)
            )
            ordered.write.mode("errorifexists").partitionBy("check_date").parquet(
                os.path.join(new_root, f"{name}.parquet")
            )
        return LogStore(self.spark, new_root)

    def rows_for_run(self, name: str, run_id: str, check_date: str) -> DataFrame:
        return self.read(name).where(
            (F.col("check_date") == F.lit(check_date).cast("date")) & (F.col("run_id") == run_id)
        )

    def broken_rules(self) -> set[str]:
        """Ids of the rules that the newest run with such rules could not evaluate."""
        if not self.exists(RULE_ERRORS_LOG):
            return set()
        per_run = self.read(RULE_ERRORS_LOG).groupBy("check_date", "run_id").agg(F.collect_set("rule_id").alias("rules"))
        newest = per_run.orderBy(F.desc_nulls_last("check_date"), F.desc("run_id")).first()
        return set(newest["rules"]) if newest else set()

    def violations_view(self) -> DataFrame:
        """The violation log with ``alert_sent`` true for stored or acknowledged rows.

        An acknowledgement names a run, a rule and the row's check time, and only
        applies to rows whose severity alerts, so no row outside a digest is marked.
        """
        log = self.read(VIOLATIONS_LOG)
        if not self.exists(ACKS_LOG):
            return log
        keys = list(RUN_KEYS[ACKS_LOG])
        acked = self.read(ACKS_LOG).select(*keys).distinct().withColumn("_acked", F.lit(True))
        delivered = F.coalesce(F.col("_acked"), F.lit(False)) & F.col("severity").isin(list(ALERT_SEVERITIES))
        return (
            log.join(acked, keys, "left")
            .withColumn("alert_sent", F.col("alert_sent") | delivered)
            .select(*SCHEMAS[VIOLATIONS_LOG].fieldNames())
        )

    def open_digests(self) -> DataFrame:
        """Outbox rows with a violation that was never acknowledged: their delivery was cut off."""
        if not (self.exists(OUTBOX) and self.exists(DIGEST_ROWS)):
            return self.spark.createDataFrame([], SCHEMAS[OUTBOX])
        acked = self.read(ACKS_LOG).select(*RUN_KEYS[ACKS_LOG])
        left = self.read(DIGEST_ROWS).join(acked, list(RUN_KEYS[ACKS_LOG]), "left_anti").select("digest_id").distinct()
        return self.read(OUTBOX).join(left, "digest_id", "left_semi")


def violation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The violations of ``folder``; rows with an acknowledgement there count as sent."""
    store = LogStore(spark, folder)
    return store.violations_view() if store.exists(ACKS_LOG) else read_table(spark, folder, VIOLATIONS_LOG)


def check_date_of(as_of: str) -> str:
    return as_of[:10]

