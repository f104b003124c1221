"""CDC log audits: missing, duplicate, late and undelivered changes, and capture volume.

All inputs combine rows from multiple logs, identified by ``source_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import CHANGE_ORDER, change_order
from ridelake.functions import utc
from ridelake.operators.keyed import union_all
from ridelake.operators.ordered import (
    window_max,
    with_window_aggregates,
    with_previous_row,
)
from ridelake.operators.quantiles import approximate_quantiles
from ridelake.sources.offsets import POSITION_COLUMNS

# 2^14 registers give distinct counts a standard error below one percent.
_HLL_PRECISION = 14
_DAYS_PER_WEEK = 7


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.select("id", "source_table", *CHANGE_ORDER, "op").distinct()


def sequence_anomalies(changes: DataFrame) -> DataFrame:
    """Return changes that violate their row's lifecycle, with the first matching ``anomaly``."""
    has_position = F.isnotnull("ts_ms") & F.isnotnull("source_lsn")
    # Partition changes without a position separately so they never precede one that has a position.
    sequenced = with_previous_row(
        _deduplicate_changes(changes).withColumn("placed", has_position),
        ["id", "source_table", "placed"],
        CHANGE_ORDER,
        ["op"],
    )
    op, previous = F.col("op"), F.col("previous")
    is_resent = (previous.ts_ms == F.col("ts_ms")) & (
        previous.source_lsn == F.col("source_lsn")
    )
    anomaly = (
        F.when(~F.col("placed"), "no_position")
        .when(is_resent, "resent")
        .when(op.isin("u", "d") & previous.isNull(), "no_create")
        .when(op.isin("u", "d") & (previous.op == "d"), "after_delete")
        .when((op == "c") & (previous.op != "d"), "create_on_live")
    )
    classified = sequenced.select(
        "source_table", *POSITION_COLUMNS, "id", "op", anomaly.alias("anomaly")
    )
    return classified.filter(F.isnotnull("anomaly"))


def find_out_of_order_changes(changes: DataFrame) -> DataFrame:
    """Return changes that arrived after a newer change to the same id in their Kafka partition."""
    op, ts_ms = F.col("op"), F.col("ts_ms")
    with_running_max = with_window_aggregates(
        _deduplicate_changes(changes.filter(ts_ms.isNotNull())),
        ["id", "source_table", "kafka_partition"],
        ["kafka_offset"],
        newest=window_max(ts_ms),
        newest_delete=window_max(F.when(op == "d", ts_ms)),
    )
    has_newer_delete = F.coalesce(F.col("newest_delete") > ts_ms, F.lit(False))
    return with_running_max.filter(F.col("newest") > ts_ms).select(
        "source_table",
        *POSITION_COLUMNS,
        "id",
        op,
        ts_ms,
        F.try_subtract("newest", ts_ms).alias("behind_ms"),
        ((op != "d") & has_newer_delete).alias("would_revive"),
    )


def audit_deletes(
    changes: DataFrame, tombstones: DataFrame, source_ids: DataFrame
) -> DataFrame:
    """Reconcile every id that was ever deleted against the tombstones, the mirror and the source.

    ``tombstones`` and ``source_ids`` have the columns ``source_table`` and ``id``.
    """
    key_columns = ["id", "source_table"]
    is_delete = F.col("op") == "d"
    combined = union_all(
        [
            _deduplicate_changes(changes),
            tombstones.withColumn("tombstone", F.lit(True)),
            source_ids.withColumn("source", F.lit(True)),
        ]
    )
    id_summary = combined.groupBy(*key_columns).agg(
        F.count_if(is_delete).alias("delete_count"),
        F.max(F.when(is_delete, F.col("ts_ms"))).alias("last_delete_ts_ms"),
        (F.count("tombstone") > 0).alias("has_tombstone"),
        F.max_by(~is_delete, change_order()).alias("in_silver"),
        (F.count("source") > 0).alias("in_source"),
    )
    status = (
        F.when(F.col("in_silver") != F.col("in_source"), "mismatch")
        .when(F.col("in_silver"), "restored")
        .otherwise("gone")
    )
    return id_summary.filter(F.col("delete_count") > 0).select(
        "source_table",
        "id",
        *id_summary.columns[len(key_columns) :],
        status.alias("status"),
    )


def estimate_capture_lag(envelopes: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the lag from source commit to Kafka record, in milliseconds.

    Snapshot reads are excluded because they have no associated commit.
    """
    lag_ms = F.try_subtract(F.unix_millis("kafka_timestamp"), F.col("source_ts_ms"))
    sent_date = utc.date_of("kafka_timestamp").alias("sent_date")
    committed = envelopes.filter(
        F.col("op").isin("c", "u", "d") & F.isnotnull("source_ts_ms")
    )
    records = committed.select(
        *POSITION_COLUMNS, "source_table", sent_date, lag_ms.alias("lag")
    )
    return (
        records.distinct()
        .groupBy("source_table", "sent_date")
        .agg(
            F.count("*").alias("record_count"),
            F.max("lag").alias("max_lag_ms"),
            *approximate_quantiles(
                "lag", lag_p50_ms=0.5, lag_p95_ms=0.95, lag_p99_ms=0.99
            ),
        )
    )


def estimate_changed_ids(changes: DataFrame) -> DataFrame:
    """Return daily change counts with approximate daily and rolling 7-day distinct id counts.

    One HyperLogLog sketch is built per day; the rolling count is the union of seven sketches.
    """
    sent_date = utc.date_of("kafka_timestamp").alias("day")
    daily_sketches = (
        changes.select(*POSITION_COLUMNS, "source_table", sent_date, "id")
        .distinct()
        .groupBy("source_table", "day")
        .agg(
            F.count("*").alias("changes"),
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("ids"),
        )
    )
    window_end_dates = F.sequence("day", F.date_add("day", _DAYS_PER_WEEK - 1))
    is_same_day = F.col("day") == F.col("sent_date")
    return (
        daily_sketches.withColumn("sent_date", F.explode(window_end_dates))
        .groupBy("source_table", "sent_date")
        .agg(
            F.max(F.when(is_same_day, F.col("changes"))).alias("change_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("ids"))).alias("ids_day"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids_7_days"),
        )
        .filter(F.isnotnull("change_count"))
    )
