"""Trip event cleaning: type casting, validation, deduplication and zone enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import from_whole_second_text
from ridelake.functions.values import finite, int32
from ridelake.operators.bounded import join_dimension
from ridelake.operators.keyed import top_row_per_key
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.trips.events import FIELDS, FieldType, TripField, parse_events

TRIP_KEY = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
]

# The trip key with its highest-cardinality column first, which makes sorting faster.
GROUPING_KEY = sorted(TRIP_KEY, key=lambda column: column != "pickup_datetime")

# Maps each rejection reason to the predicate a valid trip must satisfy. A null fails its check.
VALIDATION_RULES = {
    "pickup_time": "pickup_datetime IS NOT NULL",
    "dropoff_time": "dropoff_datetime IS NOT NULL",
    "fare": "fare_amount >= 0",
    "distance": "trip_distance > 0",
    "passengers": "passenger_count BETWEEN 1 AND 8",
}
PRECEDENCE_SQL = "struct(-kafka_partition, kafka_offset)"
VALIDATED_COLUMNS = ("fare_amount", "trip_distance", "passenger_count")


def cast_trip_fields(df: DataFrame) -> DataFrame:
    """Rename and cast the event fields in ``df`` to the silver schema, keeping other columns.

    Works on bronze rows and on trip files. NaN, infinities, codes that overflow 32 bits and
    timestamps with fractional seconds become null.
    """
    dtypes = dict(df.dtypes)
    present_fields = [field for field in FIELDS if field.name in dtypes]
    typed_struct = F.struct(
        *(_cast_field(field, dtypes[field.name]) for field in present_fields)
    )
    raw_columns = ", ".join(field.name for field in present_fields)
    # Use a generator so timestamps are parsed once, rather than again in each filter on them.
    return df.select(
        F.inline(F.array(typed_struct)), F.expr(f"* EXCEPT ({raw_columns})")
    )


@cache
def _cast_field(field: TripField, given_type: str) -> Column:
    value = F.col(field.name)
    if field.kind is FieldType.CODE:
        value = int32(value)
    elif field.kind is FieldType.NUMBER:
        value = finite(value)
    elif field.kind is FieldType.TIME and given_type == "string":
        value = from_whole_second_text(value)
    elif field.kind is FieldType.TIME:
        value = F.when(F.unix_micros(value) % 1_000_000 == 0, value)
    return value.alias(field.column)


def parse_typed_records(log_df: DataFrame, *columns: str) -> DataFrame:
    """Parse and cast only the trip key, the validated columns and ``columns`` from log records."""
    required_columns = {*TRIP_KEY, *VALIDATED_COLUMNS, *columns}
    return cast_trip_fields(
        parse_events(
            log_df, [field for field in FIELDS if field.column in required_columns]
        )
    )


def is_valid() -> Column:
    """Return a predicate that is true if a typed row passes every rule, else false or null."""
    return F.expr(" AND ".join(VALIDATION_RULES.values()))


def first_failed_rule() -> Column:
    """Return the name of the first rule that a typed row fails, or null if it is valid."""
    failures = (
        F.when(F.expr(f"({predicate}) IS NOT TRUE"), name)
        for name, predicate in VALIDATION_RULES.items()
    )
    return F.coalesce(*failures)


def precedence() -> Column:
    """Return the deduplication rank, which is greatest for lowest partition, then highest offset.

    A stored trip without a log position ranks below every log record.
    """
    return F.expr(PRECEDENCE_SQL)


def deduplicate_trips(trips_df: DataFrame) -> DataFrame:
    """Keep the row with the highest precedence for each trip key."""
    return top_row_per_key(trips_df, GROUPING_KEY, precedence())


def clean_trips(typed_df: DataFrame) -> DataFrame:
    """Return valid, deduplicated trips with their silver columns and log position."""
    columns = [field.column for field in FIELDS if field.column in typed_df.columns]
    return deduplicate_trips(
        typed_df.filter(is_valid()).selectExpr(*columns, *POSITION_COLUMNS)
    )


def extract_clean_trips(log_df: DataFrame, *columns: str) -> DataFrame:
    """Derive silver trips directly from a log. See ``parse_typed_records`` for the columns."""
    return clean_trips(parse_typed_records(log_df, *columns))


def with_zone_names(
    trips_df: DataFrame,
    zones_df: DataFrame,
    endpoints: Sequence[str] = ("pickup", "dropoff"),
) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``, which are null for locations not in the lookup."""
    for endpoint in endpoints:
        join_key = {"pickup": "pu_location_id", "dropoff": "do_location_id"}[endpoint]
        zone_names_df = zones_df.selectExpr(
            f"location_id AS {join_key}", f"zone_name AS {endpoint}_zone"
        )
        trips_df = _join_zone(trips_df, zone_names_df, join_key)
    return trips_df


def with_pickup_borough(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add the ``borough`` of the pickup location; null if the lookup has none."""
    boroughs_df = zones_df.selectExpr("location_id AS pu_location_id", "borough")
    return _join_zone(trips_df, boroughs_df, "pu_location_id")


def _join_zone(trips_df: DataFrame, zones_df: DataFrame, join_key: str) -> DataFrame:
    trip_key_columns = [column for column in TRIP_KEY if column in trips_df.columns]
    return join_dimension(trips_df, zones_df, join_key, trip_key_columns)
