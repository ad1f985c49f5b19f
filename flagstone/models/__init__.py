"""Fitted models: bounded sets of numbers that tasks apply to Arrow batches, and their storage."""
