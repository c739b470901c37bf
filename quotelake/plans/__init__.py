"""Composed jobs: ingest, clean, aggregate, refresh and merge."""
