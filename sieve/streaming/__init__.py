"""Structured Streaming jobs: rule counts and freshness kept current as rows arrive."""
