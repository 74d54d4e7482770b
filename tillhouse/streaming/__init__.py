"""Structured Streaming jobs that update tables as exports arrive, with exactly-once semantics."""
