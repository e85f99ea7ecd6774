"""Structured Streaming jobs: landing dedup and continuous ingest."""
