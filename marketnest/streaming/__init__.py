"""Incremental (Structured Streaming) versions of the activity jobs."""
