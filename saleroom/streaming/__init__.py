"""Structured Streaming jobs that update tables and aggregates with exactly-once semantics."""
