"""Health jobs and reports, each runnable on a folder of input tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridelake.cdc.envelope import parse_changes, parse_envelopes
from ridelake.cdc.queries import read_change_logs, load_mirror
from ridelake.cdc.replay import get_live_ids
from ridelake.cdc.source_tables import SOURCE_TABLES
from ridelake.health import alerts, hindsight, measure
from ridelake.session import run_concurrently
from ridelake.sources.inputs import InputFolder
from ridelake.storage.lake import Lake

DEFAULT_RUN_TIME = datetime(2025, 3, 31, tzinfo=timezone.utc)


def health_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics recorded by previous health runs."""
    return measure.read_health_log(spark, InputFolder(spark, folder).path("health_log"))


def run_append(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the CDC pipeline, append one row to the health table and return that row."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark, lambda source: load_mirror(lake, inputs, source), SOURCE_TABLES.values()
    )
    measure.import_history(lake, health_log(spark, folder))
    return measure.record_run(lake, inputs.extracts(), run_time)


def alerts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the alerts table from the health log and return it."""
    return measure.refresh_alerts(Lake.scratch(spark), health_log(spark, folder)).read()


def drift_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts between the mirrors and the source tables."""
    inputs = InputFolder(spark, folder)
    mirrors = {
        name: get_live_ids(parse_changes(inputs.records(source.log_name)))
        for name, source in SOURCE_TABLES.items()
    }
    return measure.row_count_drift(mirrors, inputs.extracts())


def active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """List the runs that raised an alert, newest first."""
    return alerts.active_alerts(health_log(spark, folder))


def drift_runs(spark: SparkSession, folder: str) -> DataFrame:
    """List the runs where the silver and source row counts differed, newest first."""
    return alerts.drift_runs(health_log(spark, folder))


def average_recent_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean processing lag of the latest 10 runs."""
    return alerts.compute_average_lag(health_log(spark, folder))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """List the latest 20 runs."""
    return alerts.recent_runs(health_log(spark, folder))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive alerting runs into incidents, with the time each took to clear."""
    return alerts.find_incidents(health_log(spark, folder))


def schedule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps between runs that breached the freshness SLA."""
    return alerts.schedule_gaps(health_log(spark, folder))


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the metrics of every past run from the change logs."""
    envelopes = parse_envelopes(read_change_logs(InputFolder(spark, folder)))
    return hindsight.backfill(envelopes, health_log(spark, folder))


def missed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving events that no health run counted."""
    envelopes = parse_envelopes(read_change_logs(InputFolder(spark, folder)))
    return hindsight.missed_events(envelopes, health_log(spark, folder))
