"""Restartable Structured Streaming jobs that incrementally update tables, scores and metrics."""
