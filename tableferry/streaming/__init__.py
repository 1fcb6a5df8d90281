"""Structured Streaming loads that resume from a checkpoint with exactly-once semantics."""
