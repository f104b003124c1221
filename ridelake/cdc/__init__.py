"""Change data capture (CDC) pipeline: ingestion, mirror tables and audits."""
