"""Structured Streaming queries that update tables incrementally."""
