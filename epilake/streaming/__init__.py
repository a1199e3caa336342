"""Structured Streaming versions of the ingest and upkeep jobs."""
