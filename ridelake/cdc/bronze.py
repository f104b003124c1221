"""CDC bronze layer: append-only tables that store each non-tombstone record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.cdc.envelope import drop_tombstones, parse_envelopes, reject_reason
from ridelake.cdc.source_tables import SourceTable
from ridelake.functions.json_text import evaluate_once
from ridelake.operators.keyed import top_row_per_key
from ridelake.operators.sized import repartition_by_size
from ridelake.sources.logs import Log
from ridelake.sources.offsets import (
    POSITION_COLUMNS,
    FULL_OFFSET_RANGE,
    OffsetRange,
    collect_spans_and_size,
)
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import LogTable, merge_offset_spans

# Bronze schema: envelope fields, the raw value and Kafka metadata.
BRONZE_COLUMNS = """
    op string, ts_ms bigint, source_lsn bigint,
    before_json string, after_json string, value_json string,
    kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp
"""
REJECT_COLUMNS = (
    "kafka_partition int, kafka_offset bigint, reason string, kafka_value string"
)
EXCERPT_LENGTH = 80


def bronze_table(lake: Lake, source: SourceTable) -> LogTable:
    """Return the bronze table for a source table's change log."""
    return LogTable(lake.location(f"bronze_{source.name}"), BRONZE_COLUMNS)


def tombstone_table(lake: Lake, source: SourceTable) -> LogTable:
    """Return the table of tombstone offsets, used to account for every record in the log."""
    schema_ddl = "kafka_partition int, kafka_offset bigint"
    return LogTable(lake.location(f"tombstones_{source.name}"), schema_ddl)


def to_bronze(records: DataFrame) -> DataFrame:
    """Parse raw log records into the bronze schema."""
    parsed = parse_envelopes(records).withColumnRenamed("kafka_value", "value_json")
    return parsed.selectExpr(*StructType.fromDDL(BRONZE_COLUMNS).names)


def land(lake: Lake, source: SourceTable, records: DataFrame) -> LogTable:
    """Append records not yet in bronze, keeping malformed values and dropping tombstones."""
    table = bronze_table(lake, source)
    table.land(drop_tombstones(records), parse=to_bronze, keeps_all=True)
    return table


def ingest(
    lake: Lake, source: SourceTable, log: Log, offsets: OffsetRange = FULL_OFFSET_RANGE
) -> LogTable:
    """Ingest an offset range into bronze. Ranges may overlap and arrive in any order."""
    return land(lake, source, log.read(offsets))


def get_resume_offsets(lake: Lake, source: SourceTable) -> OffsetRange:
    """Return the offset range after the highest offset ingested for each partition."""
    spans = merge_offset_spans(bronze_table(lake, source).current().folders)
    return OffsetRange.above(
        {partition: last_offset for partition, (_, last_offset) in spans.items()}
    )


def quarantine(lake: Lake, source: SourceTable, records: DataFrame) -> LogTable:
    """Write each invalid record to the rejects table once, with its reason and raw value."""
    table = LogTable(lake.location(f"rejects_{source.name}"), REJECT_COLUMNS)
    table.land(records, select=rejects)
    return table


def rejects(records: DataFrame) -> DataFrame:
    """Return non-tombstone records that are not valid changes, with the rejection ``reason``."""
    classified = parse_envelopes(records).withColumn(
        "reason", evaluate_once(reject_reason())
    )
    return classified.filter(F.isnotnull("reason")).select(
        *POSITION_COLUMNS, "reason", "kafka_value"
    )


def copy_without_repeats(inflated: DataFrame, target: LogTable) -> DataFrame:
    """Deduplicate a bronze table into the empty table ``target``.

    Keeps the earliest ingested copy of each record and returns those rows with a
    ``copies_removed`` count. ``inflated`` is scanned twice, first for its size and offsets.
    """
    base = target.ensure()
    if base.folders:
        raise ValueError(f"{target.location.path} already holds rows.")
    copies_removed = (F.count("*") - 1).alias("copies_removed")
    earliest_first = -F.unix_micros("ingested_at")
    spans, size = collect_spans_and_size(inflated)
    repartitioned = repartition_by_size(inflated, POSITION_COLUMNS, size)
    deduplicated = top_row_per_key(
        repartitioned, POSITION_COLUMNS[::-1], F.struct(earliest_first), copies_removed
    )
    return target.append_and_scan(base, deduplicated, spans)


def preview_latest_record(records: DataFrame) -> DataFrame:
    """Preview the non-tombstone record with the highest offset. Only that record is parsed."""
    latest_record = (
        drop_tombstones(records)
        .orderBy(F.desc("kafka_offset"), "kafka_partition")
        .limit(1)
    )
    excerpt = F.substring("after_json", 1, EXCERPT_LENGTH).alias("after_json_excerpt")
    return parse_envelopes(latest_record).select("op", *POSITION_COLUMNS, excerpt)
