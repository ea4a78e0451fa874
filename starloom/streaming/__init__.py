"""Structured Streaming ingest of feed files."""
