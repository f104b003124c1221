"""Compute CDC pipeline health metrics after a run, and fail the run on row count drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.cdc.bronze import bronze_table
from ridelake.cdc.envelope import op_counts
from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import CUSTOMERS, SOURCE_TABLES
from ridelake.functions import utc
from ridelake.health.alerts import with_alerts
from ridelake.operators.keyed import union_all, union_with_label
from ridelake.sources.inputs import count_source_rows
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import latest_capture_ms
from ridelake.storage.table import Table

# Health table schema. silver_pg_delta is the mirror row count minus the source row count.
HEALTH_COLUMNS = """
    run_timestamp timestamp,
    events_c bigint, events_u bigint, events_d bigint, events_r bigint,
    bronze_row_count bigint, silver_row_count bigint,
    bronze_silver_delta bigint, silver_pg_delta bigint,
    new_customers bigint, updated_customers bigint, deleted_customers bigint,
    processing_lag_seconds double
"""
_CUSTOMER_EVENTS = {
    "new_customers": "c",
    "updated_customers": "u",
    "deleted_customers": "d",
}


class DriftDetected(RuntimeError):
    """Raised when the mirror and source row counts differ."""

    def __init__(self, delta: int):
        super().__init__(
            f"The mirrors don't match the source tables: silver_pg_delta={delta}."
        )
        self.delta = delta


def health_table(lake: Lake) -> Table:
    """Return the health table, which has one row of metrics per run."""
    return Table(lake.location("health"), HEALTH_COLUMNS)


def alerts_table(lake: Lake) -> Table:
    """Return the alerts table, which has the health metrics plus alert columns."""
    alert_schema = "drift_alert string, silence_alert string, lag_alert string"
    return Table(lake.location("alerts"), f"{HEALTH_COLUMNS}, {alert_schema}")


def read_health_log(spark: SparkSession, path: str) -> DataFrame:
    """Read health metrics from Parquet files stored outside the lake."""
    return spark.read.schema(HEALTH_COLUMNS).parquet(path)


def import_history(lake: Lake, health: DataFrame) -> None:
    """Insert historical runs into the health table, skipping those that already exist."""
    table = health_table(lake)
    table.insert_missing(table.ensure(), health, ["run_timestamp"])


def refresh_alerts(lake: Lake, health: DataFrame) -> Table:
    """Overwrite the alerts table with ``health`` and its derived alert columns."""
    table = alerts_table(lake)
    table.replace(table.ensure(), with_alerts(health))
    return table


def compute_health_metrics(
    lake: Lake,
    extracts: Mapping[str, DataFrame],
    last_run_ms: int | None,
    run_time: datetime,
) -> DataFrame:
    """Compute the health metrics for the run at ``run_time``.

    Events captured after ``last_run_ms`` count as new, and only bronze folders containing them
    are scanned. The bronze row count and latest event time come from ingestion metadata. Lag is
    the age of that event; if bronze is empty, it is measured from the epoch and raises the alert.
    """
    bronze_folders, events = [], {}
    for name, source in SOURCE_TABLES.items():
        table = bronze_table(lake, source)
        version = table.current()
        bronze_folders += version.folders
        events[name] = table.captured_after(version, last_run_ms).select("op")
    mirrors = read_mirror_ids(lake)
    metric_inputs = union_all(
        [
            union_with_label("source_table", events),
            *(count_source_rows(mirrors, name).toDF("silver") for name in mirrors),
            *(count_source_rows(extracts, name).toDF("source") for name in extracts),
        ]
    )
    bronze_count = F.lit(sum(folder.rows for folder in bronze_folders)).cast("bigint")
    silver_count = F.sum("silver")
    latest_event_ms = F.lit(latest_capture_ms(bronze_folders) or 0).cast("bigint")
    run_ts = utc.timestamp_literal(run_time)
    customer_op = F.when(F.col("source_table") == CUSTOMERS.name, F.col("op"))
    return metric_inputs.agg(
        run_ts.alias("run_timestamp"),
        *op_counts(),
        bronze_count.alias("bronze_row_count"),
        silver_count.alias("silver_row_count"),
        (bronze_count - silver_count).alias("bronze_silver_delta"),
        (silver_count - F.sum("source")).alias("silver_pg_delta"),
        *(
            F.count_if(customer_op == op).alias(name)
            for name, op in _CUSTOMER_EVENTS.items()
        ),
        utc.age_in_seconds(latest_event_ms, run_ts).alias("processing_lag_seconds"),
    )


def record_run(
    lake: Lake, extracts: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Append health metrics for the stored tables, refresh the alerts and return the new row.

    The row is written even if drift is detected. Any existing row for ``run_time`` is
    replaced.
    """
    table = health_table(lake)
    is_current_run = F.equal_null("run_timestamp", utc.timestamp_literal(run_time))
    base_version = table.ensure()
    existing = table.read(base_version)
    last_run = F.max(F.when(~is_current_run, F.col("run_timestamp")))
    last_run_ms, is_rerun = existing.agg(
        F.unix_seconds(last_run) * 1_000, F.bool_or(is_current_run)
    ).first()
    metrics = compute_health_metrics(lake, extracts, last_run_ms, run_time)
    if is_rerun:
        health = table.read(
            table.replace(base_version, existing.filter(~is_current_run).union(metrics))
        )
    else:
        health = table.read(table.append(base_version, metrics))
    refresh_alerts(lake, health)
    return health.filter(is_current_run)


def read_mirror_ids(lake: Lake) -> dict[str, DataFrame]:
    """Read the live ids of each stored mirror, keyed by source table name."""
    return {
        name: Mirror(lake, source).rows([]) for name, source in SOURCE_TABLES.items()
    }


def row_count_drift(
    mirrors: Mapping[str, DataFrame], extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile mirror and source row counts. ``scope`` is the source table name or 'total'."""
    counts = union_all(
        count_source_rows(tables, name).select(
            F.lit(name).alias("table"), F.col("rows").alias(side)
        )
        for side, tables in (("silver", mirrors), ("source", extracts))
        for name in tables
    )
    silver_count = F.sum("silver")
    source_count = F.sum("source")
    return (
        counts.rollup("table")
        .agg(
            F.coalesce("table", F.lit("total")).alias("scope"),
            silver_count.alias("silver_rows"),
            source_count.alias("source_rows"),
            (silver_count - source_count).alias("delta"),
            (silver_count == source_count).alias("passed"),
        )
        .drop("table")
    )


def require_no_drift(total_delta: int) -> None:
    """Raise ``DriftDetected`` if the total mirror and source row counts differ."""
    if total_delta:
        raise DriftDetected(total_delta)
