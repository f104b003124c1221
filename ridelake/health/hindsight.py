"""Recompute historical health metrics from the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import CHANGE_ORDER, OPS, change_id, op_counts
from ridelake.cdc.history import with_batch_effect
from ridelake.functions import utc
from ridelake.health.alerts import EVENT_COUNTS, get_run_intervals
from ridelake.operators.bounded import join_lookup
from ridelake.operators.keyed import union_all
from ridelake.operators.ordered import window_max, window_sum, with_window_aggregates
from ridelake.session import checkpoint
from ridelake.sources.offsets import POSITION_COLUMNS


def with_first_run(records: DataFrame, health: DataFrame) -> DataFrame:
    """Add the first ``run_timestamp`` at or after each Kafka timestamp, and its ``previous_run``.

    Records sent after the last run are dropped. This is a range join binned by hour: each run
    interval is exploded into the hours it overlaps, so a record is compared with only a few runs.
    """
    run_ts = F.col("run_timestamp")
    previous_ts = F.col("previous_run")
    kafka_ts = F.col("kafka_timestamp")
    hours = F.sequence(
        utc.hour_number(F.coalesce(previous_ts, run_ts)), utc.hour_number(run_ts)
    )
    run_hours = checkpoint(
        get_run_intervals(health).withColumn("hour", F.explode(hours))
    )
    row_count, first_hour = run_hours.agg(F.count("*"), F.min("hour")).first()
    binned_records = records.withColumn(
        "hour", F.greatest(utc.hour_number(kafka_ts), F.lit(first_hour))
    )
    return (
        join_lookup(binned_records, run_hours, ["hour"], row_count)
        .filter(
            (kafka_ts <= run_ts) & (previous_ts.isNull() | (kafka_ts > previous_ts))
        )
        .drop("hour")
    )


def missed_events(envelopes: DataFrame, health: DataFrame) -> DataFrame:
    """Find late-arriving events that no run counted: captured before a run but arriving after."""
    events = envelopes.filter(F.col("op").isin(*OPS)).select(
        "source_table", *POSITION_COLUMNS, "op", "ts_ms", "kafka_timestamp"
    )
    watermark_ms = F.unix_seconds("previous_run") * 1_000
    is_missed = F.isnotnull("previous_run") & (
        F.isnull("ts_ms") | (F.col("ts_ms") <= watermark_ms)
    )
    return (
        with_first_run(events, health)
        .filter(is_missed)
        .drop("kafka_timestamp")
        .withColumnRenamed("run_timestamp", "first_seen_run")
        .distinct()
    )


def backfill(envelopes: DataFrame, health: DataFrame) -> DataFrame:
    """Recompute metrics for every past run, counting each event in the first run it was visible to.

    Instead of rebuilding the mirrors for each run, this derives the change in live row count per
    id and run, then takes a running total across runs.
    """
    records = envelopes.select(
        "source_table", change_id().alias("id"), *CHANGE_ORDER, "op", "kafka_timestamp"
    )
    batches = (
        with_first_run(records.distinct(), health)
        .groupBy("id", "source_table", "run_timestamp")
        .agg(
            F.max(F.when(F.isnotnull("id"), F.struct(*CHANGE_ORDER, "op"))).alias(
                "last"
            ),
            F.max("ts_ms").alias("newest"),
            F.count("*").alias("records"),
            *op_counts(),
        )
    )
    row_count_delta = F.col("inserted").cast("int") - F.col("deleted").cast("int")
    effects = with_batch_effect(batches, "run_timestamp").withColumn(
        "growth", row_count_delta
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*EVENT_COUNTS, "records", "growth")
    )
    runs = (
        union_all([effects, health.select("run_timestamp")])
        .groupBy("run_timestamp")
        .agg(*sums, F.max("newest").alias("newest"))
    )
    runs = with_window_aggregates(
        runs,
        [],
        ["run_timestamp"],
        bronze_before=window_sum(F.col("records")),
        silver_before=window_sum(F.col("growth")),
        newest_before=window_max(F.col("newest")),
    )
    lag = utc.age_in_seconds(
        F.greatest("newest", "newest_before"), F.col("run_timestamp")
    )
    return runs.select(
        "run_timestamp",
        *EVENT_COUNTS,
        (F.col("bronze_before") + F.col("records")).alias("bronze_row_count"),
        (F.col("silver_before") + F.col("growth")).alias("silver_row_count"),
        lag.alias("processing_lag_seconds"),
    )
