"""Structured Streaming jobs that incrementally update graph tables as edges arrive."""
