"""Structured Streaming ingest and rollup of transaction records."""
