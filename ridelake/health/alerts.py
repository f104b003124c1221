"""Alerts derived from health metrics, and reports on run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import OPS
from ridelake.functions import utc
from ridelake.operators.ordered import (
    window_sum,
    with_window_aggregates,
    with_previous_row,
)

# Alert messages that operators rely on and match against, and the high-lag threshold in seconds.
DRIFT = "DATA DRIFT"
SILENCE = "SOURCE DOWN"
LAG = "HIGH LAG"
MAX_LAG_SECONDS = 300

# Runs are scheduled every 15 minutes, and the lake's freshness SLA is 17 minutes.
SCHEDULE_SECONDS = 15 * 60
FRESHNESS_SLA_SECONDS = 17 * 60

EVENT_COUNTS = [f"events_{op}" for op in OPS]


def _alert_columns(total_events: Column) -> dict[str, Column]:
    return {
        "drift_alert": F.when(F.col("silver_pg_delta") != 0, DRIFT),
        "silence_alert": F.when(total_events == 0, SILENCE),
        "lag_alert": F.when(F.col("processing_lag_seconds") > MAX_LAG_SECONDS, LAG),
    }


def _sort_newest_first(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc("run_timestamp"))


def with_alerts(health: DataFrame) -> DataFrame:
    """Add the three alert columns, null where not raised. Null event counts are treated as 0."""
    return health.withColumns(_alert_columns(sum(map(F.zeroifnull, EVENT_COUNTS))))


def active_alerts(health: DataFrame) -> DataFrame:
    """Return runs with an alert, newest first. Null event counts raise no silence alert here."""
    alerts = _alert_columns(F.col("total_events"))
    runs = health.select(
        "run_timestamp",
        "silver_pg_delta",
        sum(map(F.col, EVENT_COUNTS)).alias("total_events"),
        "processing_lag_seconds",
    )
    return _sort_newest_first(
        runs.withColumns(alerts).dropna("all", subset=list(alerts))
    )


def drift_runs(health: DataFrame) -> DataFrame:
    """Return runs where the silver and source row counts differed, newest first."""
    drifted = with_alerts(health).filter(F.col("silver_pg_delta") != 0)
    return _sort_newest_first(
        drifted.select(
            "run_timestamp", "silver_row_count", "silver_pg_delta", "drift_alert"
        )
    )


def recent_runs(health: DataFrame, count: int = 20) -> DataFrame:
    """Return the silver row count, drift and lag of the latest ``count`` runs."""
    columns = (
        "run_timestamp",
        "silver_row_count",
        "silver_pg_delta",
        "processing_lag_seconds",
    )
    return _sort_newest_first(health.select(*columns)).limit(count)


def compute_average_lag(health: DataFrame, count: int = 10) -> DataFrame:
    """Compute the mean lag of the latest ``count`` runs, rounded to two decimal places."""
    # Use decimal arithmetic so that exact ties round half up, without floating-point error.
    lag = F.col("processing_lag_seconds")
    decimal_lag = lag.try_cast("decimal(30, 12)")
    decimal_mean = F.when(
        F.count(decimal_lag) == F.count(lag),
        F.round(F.avg(decimal_lag), 2).cast("double"),
    )
    fallback_mean = F.round(F.avg(lag), 2)
    latest_runs = _sort_newest_first(health).limit(count)
    return latest_runs.agg(
        decimal_mean.otherwise(fallback_mean).alias("avg_lag_seconds")
    )


def find_incidents(health: DataFrame) -> DataFrame:
    """Group consecutive runs with the same alert into incidents, including when each cleared."""
    alerts = {DRIFT: "drift_alert", SILENCE: "silence_alert", LAG: "lag_alert"}
    flags = [F.isnotnull(column).alias(message) for message, column in alerts.items()]
    states = with_alerts(health).unpivot("run_timestamp", flags, "alert", "raised")
    # Gaps and islands: an incident's runs and its clearing run share a count of prior clear runs.
    is_raised = F.col("raised")
    run_ts = F.col("run_timestamp")
    islands = with_window_aggregates(
        states, ["alert"], ["run_timestamp"], quiet=window_sum((~is_raised).cast("int"))
    )
    return (
        islands.groupBy("alert", "quiet")
        .agg(
            F.min(run_ts).alias("first_run"),
            F.max(F.when(is_raised, run_ts)).alias("last_run"),
            F.count_if(is_raised).alias("run_count"),
            F.max(F.when(~is_raised, run_ts)).alias("cleared_at"),
        )
        .filter(F.col("run_count") > 0)
        .withColumn("duration_seconds", utc.seconds_between("first_run", "cleared_at"))
        .drop("quiet")
    )


def get_run_intervals(health: DataFrame) -> DataFrame:
    """Pair each ``run_timestamp`` with its ``previous_run``, which is null for the first run."""
    runs = with_previous_row(health.select("run_timestamp"), [], ["run_timestamp"])
    return runs.select(
        "run_timestamp", F.col("previous.run_timestamp").alias("previous_run")
    )


def schedule_gaps(health: DataFrame) -> DataFrame:
    """Find gaps between consecutive runs that breach the freshness SLA, and count missed slots."""
    slots = [
        utc.slot_number(column, SCHEDULE_SECONDS)
        for column in ("previous_run", "run_timestamp")
    ]
    gaps = get_run_intervals(health).select(
        "previous_run",
        F.col("run_timestamp").alias("next_run"),
        utc.seconds_between("previous_run", "run_timestamp").alias("gap_seconds"),
        (slots[1] - slots[0] - 1).alias("missed_slots"),
    )
    return gaps.filter(F.col("gap_seconds") > FRESHNESS_SLA_SECONDS)
