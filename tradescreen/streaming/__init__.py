"""Structured Streaming versions of the ingest and screening jobs."""
