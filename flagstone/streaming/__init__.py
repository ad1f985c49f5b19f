"""Structured Streaming jobs that incrementally update predictions, verdicts and monitoring tables."""
