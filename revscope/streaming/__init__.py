"""Structured Streaming versions of the ingest, fact-table and trend jobs."""
