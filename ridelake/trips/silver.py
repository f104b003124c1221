"""Silver trip layer: one typed, valid row per trip, partitioned by pickup date.

The pickup time is part of the trip key, so all records for a trip fall in the same partition.
Upserts are merge-on-read: each batch is written alongside the existing partitions, and readers
select the highest-precedence record for each trip in the batch.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from ridelake.functions.utc import date_sql
from ridelake.operators.keyed import top_row_per_key
from ridelake.sources.logs import spread
from ridelake.sources.offsets import Watermarks
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.storage.versions import KeySpec, PartitionSpec, Version
from ridelake.trips.bronze import bronze_table
from ridelake.trips.cleaning import (
    GROUPING_KEY,
    PRECEDENCE_SQL,
    clean_trips,
    is_valid,
    cast_trip_fields,
    with_zone_names,
)
from ridelake.trips.events import FIELDS, parse_events

logger = logging.getLogger(__name__)

TRIP_COLUMNS = (
    ", ".join(f"{field.column} {field.kind.in_silver}" for field in FIELDS)
    + ", pickup_zone string, dropoff_zone string"
)
POSITION_FIELDS = (
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
)
BY_PICKUP_DAY = PartitionSpec("pickup_date", date_sql("pickup_datetime"))


def silver_table(lake: Lake) -> Table:
    """Return the silver trips table, including the log position of each trip's retained record."""
    position_ddl = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in POSITION_FIELDS
    )
    return Table(
        lake.location("silver_trips"), f"{TRIP_COLUMNS}, {position_ddl}", BY_PICKUP_DAY
    )


def migrate_schema(table: Table) -> Version:
    """Create the table if needed, and add the log position columns if an older schema lacks them."""
    return table.add_columns(table.ensure(), POSITION_FIELDS)


def catch_up(lake: Lake, zones: DataFrame, up_to: Watermarks | None = None) -> Version:
    """Merge the bronze rows past the saved offsets, committing the new offsets with the data.

    The offsets advance even if every new row is invalid. If ``up_to`` is given, processing stops
    at those offsets instead of the end of bronze.
    """
    table = silver_table(lake)
    base = migrate_schema(table)
    increment = bronze_table(lake).increment(base.progress, up_to)
    if increment is None:
        logger.info("silver_trips has no new bronze rows.")
        return base
    return _merge(table, base, increment.rows, zones, progress=increment.progress)


def merge(lake: Lake, records: DataFrame, zones: DataFrame) -> Version:
    """Upsert trips directly from log records, bypassing bronze. Saved offsets are unchanged."""
    table = silver_table(lake)
    return _merge(table, migrate_schema(table), parse_events(spread(records)), zones)


def to_silver(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Cast, validate and deduplicate parsed events or bronze rows, then add zone names."""
    return with_zone_names(clean_trips(cast_trip_fields(events)), zones)


def backfill(lake: Lake, trip_file: DataFrame, zones: DataFrame) -> Version:
    """Insert a file's valid trips that are missing from silver, with a null log position.

    Existing trips and saved offsets are unchanged. Duplicates within the file are resolved by
    highest total, then highest fare, then longest distance.
    """
    sort_key = F.struct("total_amount", "fare_amount", "trip_distance", F.xxhash64("*"))
    trips = top_row_per_key(
        cast_trip_fields(trip_file).filter(is_valid()), GROUPING_KEY, sort_key
    )
    null_position = {
        field.name: F.lit(None).cast(field.dataType) for field in POSITION_FIELDS
    }
    rows = with_zone_names(trips, zones).withColumns(null_position)
    table = silver_table(lake)
    return table.insert_missing(migrate_schema(table), rows, GROUPING_KEY)


def _merge(
    table: Table,
    base: Version,
    events: DataFrame,
    zones: DataFrame,
    **commit_metadata: Any,
) -> Version:
    return table.upsert(
        base,
        to_silver(events, zones),
        KeySpec(GROUPING_KEY, PRECEDENCE_SQL),
        **commit_metadata,
    )
