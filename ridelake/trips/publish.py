"""Publish the rows of a trip file as JSON events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import to_iso_text
from ridelake.functions.values import finite
from ridelake.sources.logs import Log
from ridelake.trips.events import FIELDS, FieldType, read_trip_file

_ENCODERS = {FieldType.TIME: to_iso_text, FieldType.NUMBER: finite}


def to_events(trips: DataFrame) -> DataFrame:
    """Serialize rows as events keyed by vendor. NaN and infinity are invalid JSON and become null."""
    fields = [
        _ENCODERS[kind](F.col(name)).alias(name) if kind in _ENCODERS else F.col(name)
        for name, _, kind in FIELDS
    ]
    return trips.select(
        F.col("VendorID").cast("string").alias("kafka_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(
            "kafka_value"
        ),
    )


def publish_file(path: str, log: Log) -> None:
    """Append every row of the trip file at ``path`` to ``log``, including invalid rows."""
    log.publish(to_events(read_trip_file(log.spark, path)))
