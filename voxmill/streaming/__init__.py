"""Structured Streaming jobs that keep a corpus up to date as its inputs arrive."""
