"""Schema evolution: discover row image keys and decide which become mirror columns."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.json_text import parse_object_entries, with_json_object
from ridelake.functions.values import int64
from ridelake.operators.bounded import collect_at_most
from ridelake.sources.offsets import POSITION_COLUMNS

# A key can be used as a column name only if it is a plain SQL identifier.
SAFE_NAME_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"

MAX_NEW_KEYS = 100_000

# An envelope's schema lists the payload fields, including the columns of both row images.
_DECLARED_FIELDS_SCHEMA = """fields array<struct<
    field string, fields array<struct<field string, type string, name string>>
>>"""


class NewKeys(NamedTuple):
    """New image keys, split into those added as columns (in code-point order) and those skipped."""

    added: list[str]
    skipped: list[str]


def is_safe(key: Column) -> Column:
    """Return whether a key is a valid column name."""
    return key.rlike(SAFE_NAME_PATTERN)


def find_new_keys(images: DataFrame, columns: Collection[str]) -> NewKeys:
    """Scan every map in ``images.image`` for keys that aren't in ``columns``.

    A key is skipped if it is not a valid column name or differs from a column only by case. The
    mirror stores skipped keys and their values in a map. Raises if a batch has more than
    ``MAX_NEW_KEYS`` new keys.
    """
    key = F.col("key")
    unknown_keys = (
        images.select(F.explode(F.map_keys("image")).alias("key"))
        .filter(~key.isin(*columns))
        .distinct()
        .withColumn("safe", is_safe(key))
    )
    used_names = {column.lower() for column in columns}
    new_keys = NewKeys([], [])
    for name, is_valid_name in sorted(
        collect_at_most(unknown_keys, MAX_NEW_KEYS, "new image keys")
    ):
        if is_valid_name and name.lower() not in used_names:
            used_names.add(name.lower())
            new_keys.added.append(name)
        else:
            new_keys.skipped.append(name)
    return new_keys


def compute_key_statistics(envelopes: DataFrame) -> DataFrame:
    """Compute counts and first/last seen timestamps per source table and top-level image key."""
    has_after_image = F.col("op").isin("c", "u", "r") & F.col("after_json").startswith(
        "{"
    )
    key_signature = F.transform(
        F.map_entries(parse_object_entries("after_json")),
        lambda entry: F.struct(
            entry.key.alias("key_name"), F.isnotnull(entry.value).alias("set")
        ),
    )
    # There are few distinct key signatures, so pre-aggregate by signature before exploding the keys.
    signature_counts = (
        envelopes.filter(has_after_image)
        .select(
            *POSITION_COLUMNS, "source_table", "ts_ms", key_signature.alias("shape")
        )
        .distinct()
        .groupBy("source_table", "shape")
        .agg(F.count("*").alias("images"), *_time_range_aggregates("ts_ms", "ts_ms"))
    )
    return (
        signature_counts.select("*", F.inline("shape"))
        .groupBy(
            "source_table", "key_name", is_safe(F.col("key_name")).alias("is_safe")
        )
        .agg(
            F.sum("images").alias("image_count"),
            F.sum(F.when(F.col("set"), F.col("images")).otherwise(0)).alias(
                "value_count"
            ),
            *_time_range_aggregates("first_ts_ms", "last_ts_ms"),
        )
    )


def declared_columns(records: DataFrame) -> DataFrame:
    """Return each column and type declared in the envelope schemas, with first/last seen times.

    This shows when the source added a column or changed its encoding, which would only surface as
    nulls in a typed mirror column. ``is_current`` flags the declarations in the latest record.
    """
    envelope_ddl = "schema string, payload struct<ts_ms string>"
    envelopes = with_json_object(
        records, "envelope", "kafka_value", envelope_ddl
    ).select(
        "source_table",
        "envelope.schema",
        int64(F.col("envelope.payload.ts_ms")).alias("ts_ms"),
    )
    # A log has few distinct schemas, so group first and parse each one only once.
    schemas = envelopes.groupBy("source_table", "schema").agg(
        *_time_range_aggregates("ts_ms", "ts_ms")
    )
    column = F.col("column")
    latest_ts_ms = F.max("last_ts_ms").over(Window.partitionBy("source_table"))
    return (
        schemas.withColumn(
            "part", F.explode(F.from_json("schema", _DECLARED_FIELDS_SCHEMA)["fields"])
        )
        .filter(F.col("part.field") == "after")
        .withColumn("column", F.explode("part.fields"))
        .groupBy(
            "source_table",
            column["field"].alias("column_name"),
            column["type"].alias("wire_type"),
            column["name"].alias("logical_type"),
        )
        .agg(*_time_range_aggregates("first_ts_ms", "last_ts_ms"))
        .withColumn("is_current", F.equal_null("last_ts_ms", latest_ts_ms))
    )


def _time_range_aggregates(first: str, last: str) -> list[Column]:
    return [F.min(first).alias("first_ts_ms"), F.max(last).alias("last_ts_ms")]


def order_merge_columns(columns: Collection[str]) -> list[str]:
    """Return ``id`` followed by the other columns in code-point order."""
    return ["id", *sorted(set(columns) - {"id"})]


def describe_columns(rows: DataFrame, declared_names: Collection[str]) -> DataFrame:
    """Return one row per mirror column: its type, whether it was added, and its non-null count."""
    column_types = dict(rows.dtypes)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_types[name]).alias("data_type"),
            F.lit(name != "id" and name not in declared_names).alias("is_added"),
            F.lit(position).alias("merge_position"),
            F.count(name).alias("filled_rows"),
        )
        for position, name in enumerate(order_merge_columns(column_types), start=1)
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
