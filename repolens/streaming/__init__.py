"""Structured Streaming ingest and running aggregates over the listing topic."""
