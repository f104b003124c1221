"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from ridelake.cdc import queries as cdc
from ridelake.health import queries as health
from ridelake.logs import queries as logs
from ridelake.trips import queries as trips
from tests.support.compare import explain_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_trip_report_parses_json_once_and_prunes_unused_fields(spark, generated):
    plan = explain_plan(trips.top_revenue(spark, generated))
    assert plan.count("StructField(fare_amount") == 1
    assert "tip_amount" not in plan
    assert not get_scanned_columns(plan) & {
        "kafka_key",
        "kafka_topic",
        "kafka_timestamp",
        "borough",
    }
    assert "partial_max_by" in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_cutoff_filter_is_pushed_down_before_parsing(spark, generated):
    plan = explain_plan(cdc.state_as_of(spark, generated))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(kafka_timestamp", plan)
    assert plan.count("StructField(payload") == 1


def test_hot_keys_query_scans_only_key_column(spark, generated):
    assert get_scanned_columns(
        explain_plan(logs.approx_hot_keys(spark, generated))
    ) == {"kafka_key"}


@pytest.mark.parametrize(
    "query",
    [
        cdc.customer_daily_by_country,
        cdc.customer_identity_groups,
        health.missed_events,
        health.schedule_gaps,
        trips.route_matrix,
        trips.supply_vs_demand,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(
    spark, generated, query, many_tasks
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", explain_plan(query(spark, generated))
    )
