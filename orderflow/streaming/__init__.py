"""Structured Streaming jobs: incremental ingest, running counts and arrival-driven rebuilds."""
