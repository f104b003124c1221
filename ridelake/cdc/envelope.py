"""CDC envelope parsing.

Each change log record falls into exactly one of three categories. A *tombstone* has a null value.
A *change* has a known operation and an integer id. Anything else is a *reject*.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.source_tables import SourceTable
from ridelake.functions.json_text import (
    evaluate_once,
    extract_exact_json,
    parse_object_entries,
    with_json_object,
)
from ridelake.functions.values import int64
from ridelake.operators.keyed import top_row_per_key

# Create, update, delete and snapshot read.
OPS = ("c", "u", "d", "r")

# Sorting by these columns (ascending, nulls first) puts an id's changes in chronological order.
CHANGE_ORDER = ["ts_ms", "source_lsn", "kafka_offset", "kafka_partition"]

_ENVELOPE_SCHEMA = """payload struct<
    op string, ts_ms string, before string, after string, source struct<lsn string, ts_ms string>
>"""
_LEADING_ID_PATTERN = r'\A\{"id":(-?[0-9]+)[,}]'


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records with a null Kafka value."""
    return records.filter(F.isnotnull("kafka_value"))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Drop tombstones and add the envelope fields as columns. Unparseable fields are null.

    The before and after images remain JSON, so new source columns don't affect this schema.
    """
    parsed = with_json_object(
        drop_tombstones(records), "envelope", "kafka_value", _ENVELOPE_SCHEMA
    )
    return parsed.withColumns(_envelope_columns())


@cache
def _envelope_columns() -> dict[str, Column]:
    return {
        "op": F.col("envelope.payload.op"),
        "ts_ms": int64(F.col("envelope.payload.ts_ms")),
        "source_lsn": int64(F.col("envelope.payload.source.lsn")),
        "source_ts_ms": int64(F.col("envelope.payload.source.ts_ms")),
        "before_json": _extract_image("before"),
        "after_json": _extract_image("after"),
    }


def _extract_image(name: str) -> Column:
    """Extract a row image as JSON, reparsing unless the parsed object matches the raw text."""
    parsed = F.col(f"envelope.payload.{name}")
    raw = F.col("kafka_value")
    is_verbatim = raw.contains(F.concat(F.lit(f'"{name}":'), parsed))
    needs_reparse = ~(parsed.startswith("{") & is_verbatim)
    return F.when(
        needs_reparse, extract_exact_json(raw, f"$.payload.{name}")
    ).otherwise(parsed)


@cache
def record_id() -> Column:
    """Return the id from the after image, falling back to the before image used by deletes."""
    return F.coalesce(
        _extract_image_id(F.col("after_json")), _extract_image_id(F.col("before_json"))
    )


def _extract_image_id(image: Column) -> Column:
    # Fast path: nearly every image starts with its id, and a regex is much faster than parsing JSON.
    leading_id = F.regexp_extract(image, _LEADING_ID_PATTERN, 1).try_cast("bigint")
    parsed_id = int64(F.get_json_object(image, "$.id"))
    return F.when(image.rlike(_LEADING_ID_PATTERN), leading_id).otherwise(parsed_id)


@cache
def change_id() -> Column:
    """Return the record's id if it is a valid change, otherwise null."""
    return F.when(F.col("op").isin(*OPS), record_id())


@cache
def change_order() -> Column:
    """Return a sort key that orders changes from earliest to latest."""
    return F.struct(*CHANGE_ORDER)


def select_changes(envelopes: DataFrame) -> DataFrame:
    """Filter parsed records or bronze rows to valid changes and add ``id``. Keeps duplicates."""
    return envelopes.withColumn("id", evaluate_once(change_id())).filter(
        F.isnotnull("id")
    )


def parse_changes(records: DataFrame) -> DataFrame:
    """Parse raw log records and return the valid changes. Keeps duplicates."""
    return select_changes(parse_envelopes(records))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, including deletes."""
    projected = changes.select("id", *CHANGE_ORDER, "op", "after_json")
    return top_row_per_key(projected, ["id"], change_order())


def with_image_columns(
    changes: DataFrame, source: SourceTable, columns: Iterable[str]
) -> DataFrame:
    """Replace ``after_json`` with the given columns decoded from it. Missing keys become null."""
    decoded_columns = {
        column: source.decode(F.col("after_json"), column) for column in columns
    }
    parsed = changes.withColumn(
        "after_json", evaluate_once(parse_object_entries("after_json"))
    )
    return parsed.withColumns(decoded_columns).drop("after_json")


def reject_reason() -> Column:
    """Return the rejection reason for a parsed record, or null if it is a valid change."""
    return (
        F.when(F.isnull("envelope"), "not_json")
        .when(F.isnull("envelope.payload"), "no_payload")
        .when(F.isnull("op") | ~F.col("op").isin(*OPS), "unknown_op")
        .when(record_id().isNull(), "no_id")
    )


def extract_tombstone_ids(records: DataFrame) -> DataFrame:
    """Return tombstones with the ``id`` parsed from their Kafka key, dropping those without one."""
    tombstones = records.filter(F.isnull("kafka_value"))
    parsed = with_json_object(
        tombstones, "key", "kafka_key", "payload struct<id string>"
    )
    return parsed.withColumn("id", int64(F.col("key.payload.id"))).filter(
        F.isnotnull("id")
    )


def op_counts(condition: Column | None = None) -> list[Column]:
    """Return the counts ``events_c`` to ``events_r``, optionally filtered by ``condition``."""
    op = F.col("op") if condition is None else F.when(condition, F.col("op"))
    return [F.count_if(op == op_code).alias(f"events_{op_code}") for op_code in OPS]
