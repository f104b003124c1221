"""Readers and writers for data outside the lake: logs, extracts and lookups."""
