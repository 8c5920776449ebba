"""Structured Streaming jobs that incrementally update tables from lines, ratings and requests."""
