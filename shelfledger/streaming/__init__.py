"""Structured Streaming ingest of the raw landing table."""
