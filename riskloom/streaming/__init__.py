"""Structured Streaming jobs that incrementally update stored features, scores and counts."""
