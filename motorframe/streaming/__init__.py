"""Structured Streaming versions of ingestion, request deduplication, retry state and listings."""
