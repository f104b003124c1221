"""Recover quarantined trips that were rejected only for their timestamp or number format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_text import with_json_object
from ridelake.operators.bounded import join_lookup, split_by_bloom_filter
from ridelake.session import checkpoint
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.trips import gold, silver
from ridelake.trips.bronze import rejects_table
from ridelake.trips.cleaning import (
    GROUPING_KEY,
    is_valid,
    cast_trip_fields,
    deduplicate_trips,
    with_zone_names,
)
from ridelake.trips.events import FIELDS, FieldType, TripField, parse_events

OUTCOME_COLUMNS = """
    kafka_partition int, kafka_offset bigint, outcome string,
    vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp,
    pu_location_id int, do_location_id int,
    fare_amount double, total_amount double, pickup_zone string
"""
_LENIENT_TIMESTAMP_PATTERN = r"\A([0-9-]{10})[T ]([0-9:]{8})(\.[0-9]+)?Z?\z"
_NUMERIC_STRING_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def repair_events(rejects: DataFrame) -> DataFrame:
    """Parse rejected records more leniently than silver, returning their log position and fields.

    Timestamps may have a space instead of the T, fractional seconds (truncated) and a trailing Z.
    Numbers may be strings in plain decimal notation.
    """
    string_schema = ", ".join(f"{field.name} string" for field in FIELDS)
    parsed = with_json_object(
        parse_events(rejects), "texts", "kafka_value", string_schema, allow_nan=True
    )
    return parsed.select(
        *POSITION_COLUMNS, *(_repair_field(field).alias(field.name) for field in FIELDS)
    )


def _repair_field(field: TripField) -> Column:
    parsed_value = F.col(field.name)
    raw_text = F.col("texts")[field.name]
    if field.kind is FieldType.TEXT:
        return parsed_value
    if field.kind is FieldType.TIME:
        return F.regexp_replace(parsed_value, _LENIENT_TIMESTAMP_PATTERN, "$1T$2")
    return F.coalesce(
        parsed_value,
        F.when(raw_text.rlike(_NUMERIC_STRING_PATTERN), raw_text).try_cast("double"),
    )


def replay_rejects(lake: Lake, zones: DataFrame) -> Table:
    """Replay new, repairable rejects into silver and gold, and return the cumulative outcome table.

    A record is 'rejected' if it is still invalid, or 'known' if its trip was already in silver.
    Otherwise, the record kept by deduplication is 'added' and its duplicates are 'superseded'.
    Existing trips and saved offsets are unchanged. Rerunning after an interruption at any point
    produces the same outcomes.
    """
    outcomes = Table(lake.location("replayed_trips"), OUTCOME_COLUMNS)
    base = outcomes.ensure()
    trips_table = silver.silver_table(lake)
    if increment := rejects_table(lake).increment(base.progress):
        repaired = cast_trip_fields(repair_events(increment.rows)).filter(is_valid())
        valid_records = checkpoint(with_zone_names(repaired, zones))
        deduplicated = checkpoint(deduplicate_trips(valid_records))
        trips_table.insert_missing(
            silver.migrate_schema(trips_table), deduplicated, GROUPING_KEY
        )
        classified = increment.rows.select(*POSITION_COLUMNS).join(
            _classify_outcomes(valid_records, deduplicated, trips_table),
            POSITION_COLUMNS,
            "left",
        )
        outcomes.append(
            base,
            classified.fillna({"outcome": "rejected"}),
            progress=increment.progress,
        )
    gold.refresh(lake)
    return outcomes


def _classify_outcomes(
    valid_records: DataFrame, deduplicated: DataFrame, trips_table: Table
) -> DataFrame:
    """Label each valid record as 'known', 'added' or 'superseded'.

    This replay added a trip if and only if silver stores it with the log position of its record
    in ``deduplicated``.
    """
    candidates, _ = split_by_bloom_filter(
        trips_table.read(), deduplicated, POSITION_COLUMNS
    )
    trip_key = F.struct(*GROUPING_KEY).alias("trip")
    position = F.struct(*POSITION_COLUMNS)
    inserted = deduplicated.join(candidates, POSITION_COLUMNS, "left_semi").select(
        trip_key, position.alias("winner")
    )
    outcome = (
        F.when(F.isnull("winner"), "known")
        .when(F.col("winner") == position, "added")
        .otherwise("superseded")
    )
    return join_lookup(
        valid_records.select("*", trip_key), inserted, ["trip"], deduplicated.count()
    ).withColumn("outcome", outcome)
