"""Incremental loads driven by Structured Streaming (available-now triggers)."""
