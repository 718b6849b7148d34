"""Structured Streaming jobs that keep derived tables current as rows arrive."""
