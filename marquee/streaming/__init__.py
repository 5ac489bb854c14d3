"""Structured Streaming jobs: continuous ingest and incrementally kept aggregates."""
