"""Bronze layer for trips: each log record stored once, with permissive types and no validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import LogTable
from ridelake.trips.cleaning import first_failed_rule, parse_typed_records
from ridelake.trips.events import bronze_columns, to_bronze

BRONZE_COLUMNS = f"""
    {bronze_columns()},
    kafka_key string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint
"""
REJECT_COLUMNS = "kafka_partition int, kafka_offset bigint, reason string, kafka_key string, kafka_value string"


def bronze_table(lake: Lake) -> LogTable:
    """Return the bronze table for the trip log."""
    return LogTable(lake.location("bronze_trips"), BRONZE_COLUMNS)


def rejects_table(lake: Lake) -> LogTable:
    """Return the quarantine table for rejected trip records."""
    return LogTable(lake.location("rejects_trips"), REJECT_COLUMNS)


def land(lake: Lake, records: DataFrame) -> LogTable:
    """Append the log records not yet in bronze. Malformed ones are kept with null event fields."""
    table = bronze_table(lake)
    table.land(records, select=to_bronze, keeps_all=True)
    return table


def quarantine_rejects(lake: Lake, records: DataFrame) -> LogTable:
    """Store the records that fail silver validation, once each, with the reason and raw value."""
    table = rejects_table(lake)
    table.land(records, select=rejects)
    return table


def rejects(records: DataFrame) -> DataFrame:
    """Return the log records that are not valid trips, with the first applicable ``reason``."""
    reason = (
        F.when(F.isnull("kafka_value"), "no_value")
        .when(~F.col("is_json"), "not_json")
        .otherwise(first_failed_rule())
    )
    checked_df = parse_typed_records(records).select(
        *POSITION_COLUMNS, reason.alias("reason"), "kafka_key", "kafka_value"
    )
    return checked_df.filter(F.isnotnull("reason"))
