"""Structured Streaming versions of the ingestion and per-user jobs."""
