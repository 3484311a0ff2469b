"""Structured Streaming jobs that keep results current as rows arrive."""
