"""Structured Streaming jobs that process input files as they arrive."""
