"""Versioned Parquet tables with atomic commits."""
