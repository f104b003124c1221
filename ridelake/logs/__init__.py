"""Audits of the raw Kafka logs: offset gaps, backlog and hot keys."""
