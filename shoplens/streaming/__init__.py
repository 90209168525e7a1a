"""Structured Streaming jobs that keep order analytics current as exports arrive."""
