"""Streaming jobs for the trip pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.logs import Log
from ridelake.storage.lake import Lake
from ridelake.streaming.runner import ONCE, Trigger, start_log_ingestion, start
from ridelake.trips import bronze, gold, silver


def into_bronze(lake: Lake, log: Log, trigger: Trigger = ONCE) -> StreamingQuery:
    """Stream the trip log into bronze, deduplicating records across micro-batches."""
    table = bronze.bronze_table(lake)
    return start_log_ingestion(
        lake, "bronze_trips", log, table, partial(bronze.land, lake), trigger
    )


def bronze_into_silver(
    lake: Lake, zones: DataFrame, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Incrementally load new bronze records into silver.

    The rate stream only acts as a timer. Silver tracks its own progress and finds the latest bronze
    version in a few lookups, whereas a file source would list every file on each trigger.
    """
    rate_df = lake.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        lake, "silver_trips", rate_df, lambda _: silver.catch_up(lake, zones), trigger
    )


def into_gold(
    lake: Lake, log: Log, zones: DataFrame, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Stream the trip log through silver into gold, bypassing bronze.

    Adding each batch to the totals would double-count resent trips and miss corrections. Instead,
    each batch is merged into silver, and the resulting changes are applied to gold.
    """

    def process_batch(batch_df: DataFrame) -> None:
        silver.merge(lake, batch_df, zones)
        gold.refresh(lake)

    return start_log_ingestion(
        lake, "gold_trips", log, silver.silver_table(lake), process_batch, trigger
    )
