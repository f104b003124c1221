"""An offset watermark table for consumers that track their position outside the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keyed import union_all, union_with_label
from ridelake.session import checkpoint
from ridelake.sources.inputs import WATERMARKS_SCHEMA, collect_watermarks_by_log
from ridelake.sources.offsets import POSITION_COLUMNS, is_at_or_below_watermark
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table

_PARTITION_KEY = ["log_name", "kafka_partition"]


def watermarks_table(lake: Lake) -> Table:
    """Return the table that stores the highest processed offset per log and partition."""
    return Table(lake.location("offset_marks"), WATERMARKS_SCHEMA)


def save(lake: Lake, watermarks_df: DataFrame) -> None:
    """Upsert watermarks into the stored table. Watermarks never decrease and are never deleted."""
    table = watermarks_table(lake)
    base_version = table.ensure()
    combined_df = table.read(base_version).unionByName(watermarks_df)
    table.replace(
        base_version,
        combined_df.groupBy(*_PARTITION_KEY).agg(
            F.max("max_offset").alias("max_offset")
        ),
    )


def advance_watermarks(lake: Lake, bronze: dict[str, DataFrame]) -> DataFrame:
    """Advance the stored watermarks to the latest ``bronze`` offsets and return a backlog summary.

    The result has one row per log and partition that has a watermark or a record.
    """
    stored_df = watermarks_table(lake).read()
    watermarks = collect_watermarks_by_log(stored_df)
    unprocessed_by_log = {
        log_name: df.filter(
            ~is_at_or_below_watermark(watermarks.get(log_name, {}))
        ).select(*POSITION_COLUMNS, "kafka_timestamp")
        for log_name, df in bronze.items()
    }
    backlog_df = checkpoint(
        union_all(
            [union_with_label("log_name", unprocessed_by_log).distinct(), stored_df]
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.max("max_offset").alias("old_offset"),
            F.max(F.coalesce("kafka_offset", "max_offset")).alias("new_offset"),
            F.count("kafka_offset").alias("new_records"),
            F.min("kafka_timestamp").alias("oldest_new"),
        )
    )
    save(
        lake,
        backlog_df.select(*_PARTITION_KEY, F.col("new_offset").alias("max_offset")),
    )
    return backlog_df
