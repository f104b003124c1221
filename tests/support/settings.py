"""Config overrides that force small test datasets through the code paths used for large data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def disable_partition_coalescing(spark: SparkSession):
    """Disable AQE shuffle partition coalescing to simulate data too large for one partition."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Override the size thresholds so that tables are treated as too large to broadcast."""
    with (
        patch("ridelake.operators.bounded.BROADCAST_ROWS", 0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
