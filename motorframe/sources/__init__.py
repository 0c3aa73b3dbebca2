"""Typed readers and ingestion for the crawl's tables."""
