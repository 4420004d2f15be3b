"""Structured Streaming jobs: the feeds read as unbounded streams."""
