"""DataFrame operators of the engine: typing, fused table scans, rules, logs, alerts, reports."""
