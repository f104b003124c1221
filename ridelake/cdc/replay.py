"""Reconstruct a source table's state by replaying its changes, without a stored mirror."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import (
    CHANGE_ORDER,
    change_order,
    get_latest_changes,
    with_image_columns,
)
from ridelake.cdc.source_tables import SourceTable
from ridelake.functions import utc
from ridelake.functions.json_text import parse_object_entries
from ridelake.operators.keyed import top_row_per_key, classify_changes, flatten_changes
from ridelake.sources.offsets import Watermarks, is_at_or_below_watermark


def compute_final_state(
    changes: DataFrame, source: SourceTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``id``, ``columns`` and the latest ``ts_ms`` of each live row after all ``changes``."""
    columns = list(source.columns) if columns is None else columns
    live_rows = get_latest_changes(changes).filter(F.col("op") != "d")
    return with_image_columns(live_rows, source, columns).select(
        "id", *columns, "ts_ms"
    )


def compute_state_as_of(
    changes: DataFrame,
    cutoff: datetime,
    source: SourceTable,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reconstruct the mirror from changes with a Kafka timestamp at or before ``cutoff``."""
    changes_up_to_cutoff = changes.filter(
        F.col("kafka_timestamp") <= utc.timestamp_literal(cutoff)
    )
    return compute_final_state(changes_up_to_cutoff, source, columns)


def get_live_ids(changes: DataFrame) -> DataFrame:
    """Return the ids whose latest change is not a delete."""
    latest_ops = changes.groupBy("id").agg(F.max_by("op", change_order()).alias("op"))
    return latest_ops.filter(F.col("op") != "d").select("id")


def compact_log(changes: DataFrame) -> DataFrame:
    """Return the latest change and the count of distinct changes per source table and id."""
    distinct_changes = changes.select(
        "id", "source_table", "op", *CHANGE_ORDER
    ).distinct()
    change_count = F.count("*").alias("change_count")
    return top_row_per_key(
        distinct_changes, ["id", "source_table"], change_order(), change_count
    ).select(
        "source_table",
        "id",
        "op",
        "ts_ms",
        "source_lsn",
        "kafka_partition",
        "kafka_offset",
        "change_count",
    )


def compute_net_changes_since(
    changes: DataFrame,
    watermarks: Watermarks,
    source: SourceTable,
    columns: Sequence[str],
) -> DataFrame:
    """Return the net changes between the state at ``watermarks`` and the final state.

    Both states are computed in a single pass. The output schema is that of ``flatten_changes``.
    """
    change = F.struct(*CHANGE_ORDER, "op", "after_json")
    states = changes.groupBy("id").agg(
        F.max(F.when(is_at_or_below_watermark(watermarks), change)).alias("old"),
        F.max(change).alias("new"),
    )
    states = states.filter(~F.equal_null("old", "new"))
    for side in ("old", "new"):
        row = F.struct(*(source.decode(F.col("image"), column) for column in columns))
        states = states.withColumn("image", parse_object_entries(f"{side}.after_json"))
        states = states.withColumn(side, F.when(F.col(f"{side}.op") != "d", row))
    return flatten_changes(classify_changes(states), "id", columns)
