"""Health metrics, alerts and the row count drift check for the CDC pipeline."""
