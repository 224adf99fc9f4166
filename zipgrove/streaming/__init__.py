"""Structured Streaming jobs that incrementally update tables as dumps and deltas arrive."""
