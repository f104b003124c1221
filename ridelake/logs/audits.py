"""Audit offset gaps, hot keys and multi-partition keys. Inputs combine logs by ``log_name``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.ordered import window_max, with_window_aggregates

_PARTITION_KEY = ["log_name", "kafka_partition"]

# Report keys with at least 0.75% of a log's keyed rows. The sketch tracks enough keys to keep its
# error well under 0.25%, so keys at 1% are never missed and keys under 0.5% are never reported.
HOT_KEY_SHARE = 0.0075
_MAX_TRACKED_KEYS = 4_096


def audit_offsets(logs: DataFrame) -> DataFrame:
    """Return row, distinct record and null-value counts and offset gap statistics per partition.

    Offsets are first aggregated into 64-bit bitmaps. This deduplicates rows and shrinks the data
    64-fold before the first shuffle, and no partition ever needs a full sort.
    """
    offset_bit = F.expr("shiftleft(1L, cast(kafka_offset & 63 AS int))")
    bitmaps_df = logs.groupBy(
        *_PARTITION_KEY, F.shiftright("kafka_offset", 6).alias("word")
    ).agg(
        F.count("*").alias("rows"),
        F.bit_or(offset_bit).alias("present"),
        F.bit_or(F.when(F.isnull("kafka_value"), offset_bit).otherwise(0)).alias(
            "empty"
        ),
    )
    bits = F.bin("present")
    trimmed_bits = F.rtrim(bits, F.lit("0"))
    last_offset = F.col("word") * 64 + (F.length(bits) - 1)
    bitmaps_df = bitmaps_df.select(
        *_PARTITION_KEY,
        "rows",
        F.bit_count("present").alias("records"),
        F.bit_count("empty").alias("empty"),
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first"),
        last_offset.alias("last"),
        F.transform(F.regexp_extract_all(trimmed_bits, F.lit("0+"), 0), F.length).alias(
            "holes"
        ),
    )
    gap_before = F.col("first") - F.col("last_before") - 1
    return (
        with_window_aggregates(
            bitmaps_df, _PARTITION_KEY, ["first"], last_before=window_max(F.col("last"))
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("records").alias("record_count"),
            F.sum("empty").alias("empty_records"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.sum(F.size("holes")) + F.count_if(gap_before > 0)).alias("gap_count"),
            (F.max("last") - F.min("first") - F.sum("records") + 1).alias(
                "missing_offsets"
            ),
            F.max(F.greatest(F.array_max("holes"), gap_before, F.lit(0))).alias(
                "longest_gap"
            ),
        )
    )


def find_hot_keys(logs: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find keys with roughly ``min_share`` or more of their log's keyed rows, duplicates included.

    A fixed-size frequent-items sketch finds them in one pass, without shuffling any keys.
    """
    max_hot_keys = int(1 / min_share) + 1
    top_keys = F.call_function(
        "approx_top_k",
        F.col("kafka_key"),
        F.lit(max_hot_keys),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return (
        logs.filter(F.isnotnull("kafka_key"))
        .groupBy("log_name")
        .agg(top_keys.alias("frequent"), F.count("*").alias("keyed_rows"))
        .select(
            "log_name",
            F.inline("frequent").alias("kafka_key", "estimated_rows"),
            "keyed_rows",
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("keyed_rows"))
    )


def moved_keys(logs: DataFrame) -> DataFrame:
    """Find keys written to multiple partitions, with their offset and timestamp range in each.

    Kafka guarantees order only within a partition, so consumers may see these keys' records out of
    order. The silver layer keeps the trip record from the lower partition even if it is older.
    """
    key_ranges_df = (
        logs.filter(F.isnotnull("kafka_key"))
        .groupBy("log_name", "kafka_key", "kafka_partition")
        .agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
    )
    partition_count = F.count("*").over(Window.partitionBy("kafka_key", "log_name"))
    return key_ranges_df.withColumn("partition_count", partition_count).filter(
        F.col("partition_count") > 1
    )
