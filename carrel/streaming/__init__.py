"""Structured Streaming jobs. Each run processes the data that arrived since the previous run, then stops."""
