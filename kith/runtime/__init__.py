"""Runtime utilities for all jobs: session setup, size limits, file access and scratch storage."""
