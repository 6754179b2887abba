"""sieve: a Spark-native data-quality engine.

It stages source tables as text, observes them for freshness and volume,
evaluates a registry of validation rules (all predicate rules of a table in
one scan), keeps append-only result logs, sends severity-based alert digests
and computes the monitoring dashboard, all with the DataFrame API and Spark SQL.
"""

__version__ = "0.1.0"
