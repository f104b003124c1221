"""Structured Streaming jobs that keep lake tables current between scheduled runs."""
