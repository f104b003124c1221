"""Boundary tests for the alert rules, using synthetic health metrics."""

from datetime import datetime, timedelta

import pytest

from ridelake.health import alerts
from tests.support.compare import rows
from tests.support.records import utc

HEALTHY_METRICS = {"silver_pg_delta": 0, "processing_lag_seconds": 1.0}
COLUMNS = """
    run_timestamp timestamp, events_c bigint, events_u bigint, events_d bigint, events_r bigint,
    silver_pg_delta bigint, processing_lag_seconds double
"""


@pytest.fixture
def health(spark):
    """Return a factory for runs 15 minutes apart, with the given metrics overriding healthy defaults."""

    def make_runs_df(*overrides: dict):
        defaults = {**dict.fromkeys(alerts.EVENT_COUNTS, 1), **HEALTHY_METRICS}
        timestamps = (
            utc("2025-03-03T00:00:00") + timedelta(minutes=15 * n) for n in range(99)
        )
        runs = [
            {"run_timestamp": ts, **defaults, **metrics}
            for ts, metrics in zip(timestamps, overrides)
        ]
        return spark.createDataFrame(runs, COLUMNS)

    return make_runs_df


def make_lag_metrics(*seconds: float | None) -> list[dict]:
    return [{"processing_lag_seconds": lag} for lag in seconds]


def test_high_lag_alert_fires_only_above_300_seconds(health):
    alerts_df = alerts.active_alerts(
        health(*make_lag_metrics(300.0, 300.001, None, -400.0))
    )
    assert rows(alerts_df.select("processing_lag_seconds", "lag_alert")) == [
        (300.001, "HIGH LAG")
    ]


def test_null_counts_trigger_silence_alert_in_table_but_not_in_report(health):
    runs_df = health(dict.fromkeys([*alerts.EVENT_COUNTS, "silver_pg_delta"]))
    alerts_df = alerts.with_alerts(runs_df).select("silence_alert", "drift_alert")
    assert (rows(alerts_df), rows(alerts.active_alerts(runs_df))) == (
        [("SOURCE DOWN", None)],
        [],
    )


@pytest.mark.parametrize(
    ("seconds", "mean"),
    [
        ((1.0, 1.01), 1.01),
        ((900.0, -4.0, *[None] * 9), -4.0),
        ((1e30, 0.0), 5e29),
        ((None,), None),
    ],
)
def test_average_lag_uses_last_ten_runs(health, seconds, mean):
    assert rows(alerts.compute_average_lag(health(*make_lag_metrics(*seconds)))) == [
        (mean,)
    ]


def test_incident_ends_at_next_healthy_run(health):
    incidents_df = alerts.find_incidents(
        health(*make_lag_metrics(999.0, 999.0, 1.0, 999.0))
    )
    assert rows(incidents_df.select("first_run", "run_count", "duration_seconds")) == [
        (datetime(2025, 3, 3, 0, 0), 2, 1_800.0),
        (datetime(2025, 3, 3, 0, 45), 1, None),
    ]


@pytest.mark.parametrize(
    "report", [alerts.active_alerts, alerts.drift_runs, alerts.recent_runs]
)
def test_reports_list_latest_run_first(health, report):
    runs_df = health(*({"silver_pg_delta": delta} for delta in (1, 2, 3))).repartition(
        3
    )
    extra_columns = "bronze_row_count silver_row_count bronze_silver_delta".split()
    report_rows = report(
        runs_df.withColumns(dict.fromkeys(extra_columns, runs_df.events_c))
    ).collect()
    assert [run.silver_pg_delta for run in report_rows] == [3, 2, 1]
