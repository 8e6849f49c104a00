"""Structured Streaming jobs that update stored tables incrementally. Late-arriving rows are never dropped."""
