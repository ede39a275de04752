"""Structured Streaming jobs: ingestion with dedup and continuously maintained reports."""
