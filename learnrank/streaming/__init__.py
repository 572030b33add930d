"""Incremental click aggregates maintained with Structured Streaming."""
