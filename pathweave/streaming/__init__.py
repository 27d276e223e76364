"""Incremental jobs fed by Structured Streaming."""
