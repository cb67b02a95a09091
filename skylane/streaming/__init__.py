"""Structured Streaming ingest of delivered flight files."""
