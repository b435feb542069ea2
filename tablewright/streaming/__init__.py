"""Structured Streaming versions of the load, data quality and scoring jobs."""
