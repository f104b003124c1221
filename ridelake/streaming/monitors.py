"""Streams that monitor a change log: event counts per 15-minute window, and activity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.cdc.envelope import OPS, op_counts, parse_envelopes
from ridelake.cdc.source_tables import SourceTable
from ridelake.functions import utc
from ridelake.health.alerts import EVENT_COUNTS
from ridelake.operators.ordered import window_max, with_window_aggregates
from ridelake.sources.logs import Log, spread
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import LogTable
from ridelake.storage.table import Table
from ridelake.storage.versions import PartitionSpec
from ridelake.streaming.runner import ONCE, Trigger, start_log_ingestion

WINDOW_MS = 15 * 60 * 1_000
SILENCE_THRESHOLD_MS = 300 * 1_000

# Both tables use partitions of about 50 days, so a batch doesn't rewrite years of history.
_PERIOD_BITS = 32


def counts_table(lake: Lake, source: SourceTable) -> Table:
    """Return the table of a source's event counts by op and 15-minute capture time window."""
    counts_ddl = ", ".join(f"{name} bigint" for name in EVENT_COUNTS)
    return Table(
        lake.location(f"change_counts_{source.name}"),
        f"window_start timestamp, {counts_ddl}, newest_ts_ms bigint",
        PartitionSpec(
            "period", f"shiftright(unix_millis(window_start), {_PERIOD_BITS})"
        ),
    )


def into_counts(
    lake: Lake, source: SourceTable, log: Log, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Count each event exactly once in its 15-minute window, even if it is late or redelivered.

    Events are first deduplicated into a narrow log table. Its new rows are then added to the
    counts, which are committed atomically with the read position in that table.
    """
    events_table = LogTable(
        lake.location(f"counted_events_{source.name}"),
        "kafka_partition int, kafka_offset bigint, op string, ts_ms bigint",
    )
    target_table = counts_table(lake, source)
    window_start = utc.slot_start(
        utc.from_epoch_millis(F.col("ts_ms")), WINDOW_MS // 1_000
    )

    def extract_events(records_df: DataFrame) -> DataFrame:
        is_countable = F.col("op").isin(*OPS) & F.isnotnull("ts_ms")
        return (
            parse_envelopes(records_df)
            .filter(is_countable)
            .select(*POSITION_COLUMNS, "op", "ts_ms")
        )

    def merge_counts(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in EVENT_COUNTS)
        return partials_df.groupBy(*keys).agg(
            *sums, F.max("newest_ts_ms").alias("newest_ts_ms")
        )

    def process_batch(batch_df: DataFrame) -> None:
        events_table.land(batch_df, select=extract_events)
        base = target_table.ensure()
        if increment := events_table.increment(base.progress):
            new_counts_df = increment.rows.groupBy(
                window_start.alias("window_start")
            ).agg(*op_counts(), F.max("ts_ms").alias("newest_ts_ms"))
            target_table.merge(
                base,
                new_counts_df,
                ["window_start"],
                merge_counts,
                progress=increment.progress,
            )

    return start_log_ingestion(
        lake, f"change_counts_{source.name}", log, target_table, process_batch, trigger
    )


def signs_of_life_table(lake: Lake, source: SourceTable) -> Table:
    """Return the table of a source's first and last capture time per non-empty 5-minute slot."""
    return Table(
        lake.location(f"signs_of_life_{source.name}"),
        "slot bigint, first_ms bigint, last_ms bigint",
        PartitionSpec("period", f"slot div {2**_PERIOD_BITS // SILENCE_THRESHOLD_MS}"),
    )


def into_signs_of_life(
    lake: Lake, source: SourceTable, log: Log, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Track the first and last capture time per slot for exact activity gap detection.

    A reportable gap is longer than a slot, so no other times are needed. Min and max are
    unaffected by duplicates and arrival order.
    """
    table = signs_of_life_table(lake, source)

    def merge_time_bounds(activity_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        bounds = F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        return activity_df.groupBy(*keys).agg(*bounds)

    def process_batch(batch_df: DataFrame) -> None:
        ts_ms = F.col("ts_ms")
        activity_df = parse_envelopes(spread(batch_df)).select(
            utc.floor_div(ts_ms, SILENCE_THRESHOLD_MS).alias("slot"),
            ts_ms.alias("first_ms"),
            ts_ms.alias("last_ms"),
        )
        table.merge(
            table.ensure(),
            merge_time_bounds(activity_df.dropna(), ["slot"]),
            ["slot"],
            merge_time_bounds,
        )

    return start_log_ingestion(
        lake, f"signs_of_life_{source.name}", log, table, process_batch, trigger
    )


def detect_activity_gaps(activity_df: DataFrame) -> DataFrame:
    """Return the gaps of over five minutes between consecutive events, per ``source_table``."""
    previous_event_ms = window_max(F.col("last_ms"))
    slots_df = with_window_aggregates(
        activity_df, ["source_table"], ["slot"], since_ms=previous_event_ms
    )
    gap_start = F.col("since_ms")
    gap_end = F.col("first_ms")
    gap_ms = gap_end.cast("decimal(20, 0)") - gap_start
    return slots_df.filter(gap_ms > SILENCE_THRESHOLD_MS).select(
        "source_table",
        utc.from_epoch_millis(gap_start).alias("silent_from"),
        utc.from_epoch_millis(gap_end).alias("silent_until"),
        (gap_ms.cast("double") / 1_000).alias("silent_seconds"),
    )
