"""Structured Streaming jobs: continuous ingest, lake sinks and incremental gold."""
