"""Trip event schema, with readers for JSON events and Parquet trip files."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.json_text import with_json_object


class FieldType(Enum):
    """A field's SQL type in bronze, in a trip file and in silver."""

    CODE = ("double", "bigint", "int")
    NUMBER = ("double", "double", "double")
    TIME = ("string", "timestamp", "timestamp")
    TEXT = ("string", "string", "string")

    def __init__(self, in_bronze: str, in_file: str, in_silver: str):
        self.in_bronze = in_bronze
        self.in_file = in_file
        self.in_silver = in_silver


class TripField(NamedTuple):
    """A field's name in events and bronze, its silver column name, and its type."""

    name: str
    column: str
    kind: FieldType


# The declared fields of a trip event, in the order in which producers send them.
FIELDS = (
    TripField("VendorID", "vendor_id", FieldType.CODE),
    TripField("tpep_pickup_datetime", "pickup_datetime", FieldType.TIME),
    TripField("tpep_dropoff_datetime", "dropoff_datetime", FieldType.TIME),
    TripField("passenger_count", "passenger_count", FieldType.CODE),
    TripField("trip_distance", "trip_distance", FieldType.NUMBER),
    TripField("RatecodeID", "ratecode_id", FieldType.CODE),
    TripField("store_and_fwd_flag", "store_and_fwd_flag", FieldType.TEXT),
    TripField("PULocationID", "pu_location_id", FieldType.CODE),
    TripField("DOLocationID", "do_location_id", FieldType.CODE),
    TripField("payment_type", "payment_type", FieldType.CODE),
    TripField("fare_amount", "fare_amount", FieldType.NUMBER),
    TripField("extra", "extra", FieldType.NUMBER),
    TripField("mta_tax", "mta_tax", FieldType.NUMBER),
    TripField("tip_amount", "tip_amount", FieldType.NUMBER),
    TripField("tolls_amount", "tolls_amount", FieldType.NUMBER),
    TripField("total_amount", "total_amount", FieldType.NUMBER),
    TripField("congestion_surcharge", "congestion_surcharge", FieldType.NUMBER),
    TripField("airport_fee", "airport_fee", FieldType.NUMBER),
    TripField("cbd_congestion_fee", "cbd_congestion_fee", FieldType.NUMBER),
)
NUMERIC_FIELDS = tuple(field for field in FIELDS if field.kind.in_bronze == "double")

# Match numeric fields holding a quoted NaN or infinity, which Spark's JSON reader parses as numbers.
_NUMERIC_NAMES = "|".join(field.name for field in NUMERIC_FIELDS)
_QUOTED_NON_FINITE_PATTERN = '"[+-]?(?:NaN|INF|Infinity)"'
_NON_FINITE_FIELD_PATTERN = (
    rf'("(?:{_NUMERIC_NAMES})"\s*:\s*){_QUOTED_NON_FINITE_PATTERN}'
)


def parse_events(records: DataFrame, fields: Sequence[TripField] = FIELDS) -> DataFrame:
    """Parse ``fields`` from each record's JSON value and add an ``is_json`` flag.

    Field names are case-sensitive. Missing or mistyped fields are null. If the value is not a
    complete JSON object, all fields are null.
    """
    return _with_parsed_event(records, fields).selectExpr(
        *(f"event.{field.name}" for field in fields),
        "event IS NOT NULL AS is_json",
        "* EXCEPT (event)",
    )


def to_bronze(records: DataFrame) -> DataFrame:
    """Parse all trip fields, preserving unquoted NaN and infinity values and nulling quoted ones."""
    abs_values_sql = ", ".join(f"abs(event.{field.name})" for field in NUMERIC_FIELDS)
    parsed_fields_sql = ", ".join(
        f"event.{field.name} AS {field.name}" for field in FIELDS
    )
    # A regex scan costs as much as parsing, so only scan records that yielded a non-finite number.
    sanitized_sql = f"""CASE
        WHEN greatest({abs_values_sql}) >= double('inf') AND kafka_value RLIKE '{_QUOTED_NON_FINITE_PATTERN}'
        THEN from_json(
            regexp_replace(kafka_value, r'{_NON_FINITE_FIELD_PATTERN}', '$1null'), '{bronze_columns()}'
        )
        ELSE struct({parsed_fields_sql})
    END"""
    return _with_parsed_event(records, FIELDS).selectExpr(
        f"inline(array({sanitized_sql}))", "* EXCEPT (event)"
    )


def bronze_columns(fields: Sequence[TripField] = FIELDS) -> str:
    """Return the DDL schema for ``fields`` using bronze's permissive types."""
    return ", ".join(f"{field.name} {field.kind.in_bronze}" for field in fields)


def _with_parsed_event(records: DataFrame, fields: Sequence[TripField]) -> DataFrame:
    return with_json_object(
        records, "event", "kafka_value", bronze_columns(fields), allow_nan=True
    )


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet trip file, matching its columns to the event field names case-insensitively."""
    schema = ", ".join(f"{field.name} {field.kind.in_file}" for field in FIELDS)
    return spark.read.schema(schema).parquet(path)
