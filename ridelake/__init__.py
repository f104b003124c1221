"""Spark jobs that turn a ride service's change logs and trip events into a lakehouse."""

__version__ = "0.1.0"
