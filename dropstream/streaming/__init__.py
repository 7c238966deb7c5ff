"""Structured Streaming jobs: the continuous ingest and the stateful monitors."""
