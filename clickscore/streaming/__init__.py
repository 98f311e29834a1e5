"""Structured Streaming jobs: running counts, score updates and the topic scorer."""
