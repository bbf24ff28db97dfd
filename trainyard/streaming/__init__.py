"""Structured Streaming versions of the rating jobs."""
