"""Structured Streaming jobs: incremental curation, alerts and hourly counts."""
