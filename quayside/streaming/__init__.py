"""Structured Streaming queries that incrementally update output tables as rows arrive."""
