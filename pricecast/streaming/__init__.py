"""Structured Streaming versions of the history, feature and forecast jobs."""
