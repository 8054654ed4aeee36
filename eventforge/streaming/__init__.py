"""Structured Streaming jobs: landing the topic, and incremental reports kept
up to date in keyed tables.  Every job has its own checkpoint, so it restarts
on its own without losing or repeating input."""
