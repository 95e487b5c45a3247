"""Incremental (Structured Streaming) versions of the daily flow jobs."""
