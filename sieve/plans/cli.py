"""Command-line entry for scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files sieve.zip sieve/plans/cli.py quality_run \\
        --folder s3://bucket/staging --state-dir s3://bucket/dq-state \\
        --as-of "2025-01-01 00:00:00" --output s3://bucket/dq-results/run=2025010100

The job's result is written as Parquet to ``--output`` when given, else shown.

A deployment described by a settings file runs as one job,
``source_to_dashboard``, or step by step on the same state folder:
``load_sources``, ``check_staged``, ``alert_run``, ``refresh_tiles``.
``--folder`` then holds the rules and any earlier logs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sieve.plans import alerting, dashboard, deployment, runs
from sieve.session import ensure_utc

JOBS = {
    "quality_run": runs.quality_run,
    "configured_quality_run": runs.configured_quality_run,
    "observability_run": runs.observability_run,
    "rule_run": runs.rule_run,
    "alert_run": alerting.alert_run,
}


#: Jobs on the sources that a settings file names.
DEPLOYMENT_JOBS = {
    "load_sources": lambda spark, args: deployment.load_sources(spark, args.settings, args.state_dir, args.as_of),
    "check_staged": lambda spark, args: deployment.check_staged(
        spark, args.folder, args.settings, args.state_dir, args.as_of
    ),
    "refresh_tiles": lambda spark, args: deployment.refresh_tiles(spark, args.folder, args.state_dir, args.as_of),
    "source_to_dashboard": lambda spark, args: deployment.source_to_dashboard(
        spark, args.folder, args.settings, args.state_dir, args.as_of
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sieve")
    parser.add_argument("job", choices=sorted([*JOBS, *DEPLOYMENT_JOBS, "dashboard_refresh"]))
    parser.add_argument("--folder", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--state-dir", required=True, help="folder of the logs, outbox and acknowledgements")
    parser.add_argument("--as-of", required=True, help="run time, 'yyyy-MM-dd HH:mm:ss' UTC")
    parser.add_argument("--registry-dir", help="quality_run: use the latest registry version stored here")
    parser.add_argument("--settings", help="settings file (configured_quality_run: default is the shipped one)")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    args = parser.parse_args(argv)
    if args.job in ("load_sources", "check_staged", "source_to_dashboard") and not args.settings:
        parser.error(f"{args.job} needs --settings")
    spark = SparkSession.builder.appName(f"sieve-{args.job}").getOrCreate()
    ensure_utc(spark)
    if args.job == "dashboard_refresh":
        result = dashboard.dashboard_refresh(spark, args.folder, as_of=args.as_of, out_dir=args.state_dir)
    elif args.job in DEPLOYMENT_JOBS:
        result = DEPLOYMENT_JOBS[args.job](spark, args)
    elif args.job == "quality_run":
        result = runs.quality_run(
            spark, args.folder, as_of=args.as_of, state_dir=args.state_dir, registry_dir=args.registry_dir
        )
    else:
        chosen = {"settings_path": args.settings} if args.settings and args.job == "configured_quality_run" else {}
        result = JOBS[args.job](spark, args.folder, as_of=args.as_of, state_dir=args.state_dir, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
