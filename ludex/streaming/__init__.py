"""Structured Streaming forms of the user-state jobs."""
