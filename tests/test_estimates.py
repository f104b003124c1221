"""Tests that sketch-based reports match exact results within their error bounds."""

from datetime import timedelta

import pytest

from ridelake.cdc.audits import estimate_changed_ids
from ridelake.cdc.queries import approx_capture_lag, approx_changed_ids
from ridelake.logs.audits import find_hot_keys
from ridelake.logs.queries import approx_hot_keys
from ridelake.plain_sql import inline_dependencies
from ridelake.trips.queries import approx_fare_quantiles
from tests.support.brute_force import is_quantile
from tests.support.compare import rows, run_sql


@pytest.fixture(params=["largest", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(input_dir: str, dependencies: str, sql: str) -> list[tuple]:
    return rows(
        run_sql(inline_dependencies(f"-- uses: {dependencies}\n{sql}"), input_dir)
    )


def test_fare_quantiles(spark, folder):
    sql = "SELECT pickup_zone, list(fare_amount) FROM trip_silver GROUP BY pickup_zone"
    zone_fares = run_exact_query(folder, "trip_silver", sql)
    estimates = rows(approx_fare_quantiles(spark, folder))
    for (zone, fares), estimate in zip(zone_fares, estimates, strict=True):
        assert estimate[:2] == (zone, len(fares))
        for value, probability in zip(estimate[2:], (0.5, 0.9, 0.99), strict=True):
            assert is_quantile(value, fares, probability)


def test_capture_lag(spark, folder):
    sql = """
        SELECT source_table, kafka_timestamp::DATE,
            list(epoch_us(kafka_timestamp) // 1000 - source_ts_ms)
        FROM change_records WHERE op IN ('c', 'u', 'd') AND source_ts_ms IS NOT NULL GROUP BY ALL
    """
    estimates = rows(approx_capture_lag(spark, folder))
    for (*group_key, lags), estimate in zip(
        run_exact_query(folder, "change_records", sql), estimates, strict=True
    ):
        assert estimate[:4] == (*group_key, len(lags), max(lags))
        for value, probability in zip(estimate[4:], (0.5, 0.95, 0.99), strict=True):
            assert is_quantile(value, lags, probability)


def test_changed_ids(spark, folder):
    sql = (
        "SELECT source_table, kafka_timestamp::DATE, list(id) FROM changes GROUP BY ALL"
    )
    daily_ids = {
        (table, day): ids for table, day, ids in run_exact_query(folder, "changes", sql)
    }
    estimates = rows(approx_changed_ids(spark, folder))
    assert [estimate[:2] for estimate in estimates] == list(daily_ids)
    for table, day, change_count, daily_estimate, weekly_estimate in estimates:
        weekly_ids = {
            i
            for days_ago in range(7)
            for i in daily_ids.get((table, day - timedelta(days_ago)), [])
        }
        assert change_count == len(daily_ids[table, day])
        assert daily_estimate == pytest.approx(
            len(set(daily_ids[table, day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.05, abs=2)


def test_changed_ids_when_cardinality_exceeds_sketch_capacity(spark):
    changes_df = spark.range(600_000).selectExpr(
        "'customers' AS source_table",
        "0 AS kafka_partition",
        "id AS kafka_offset",
        "timestamp_seconds(id div 300000 * 6 * 86400) AS kafka_timestamp",
        "id % 400000 AS id",
    )
    estimates = [row[2:] for row in rows(estimate_changed_ids(changes_df))]
    assert estimates == [
        pytest.approx((300_000, 300_000, 300_000), rel=0.05),
        pytest.approx((300_000, 300_000, 400_000), rel=0.05),
    ]


def test_hot_keys(spark, folder):
    sql = """
        SELECT log_name, kafka_key, count(*), (sum(count(*)) OVER (PARTITION BY log_name))::BIGINT
        FROM log_rows WHERE kafka_key IS NOT NULL GROUP BY log_name, kafka_key
    """
    exact_counts = {
        (log, key): counts
        for log, key, *counts in run_exact_query(folder, "log_rows", sql)
    }
    hot_keys = rows(approx_hot_keys(spark, folder))
    assert {row[:2] for row in hot_keys} >= {
        k for k, (n, total) in exact_counts.items() if n >= total / 100
    }
    for log, key, estimate, keyed_rows in hot_keys:
        count, total = exact_counts.pop((log, key))
        assert keyed_rows == total
        assert abs(estimate - count) <= total / 200 <= count


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 202 = 1 THEN 'warm' ELSE string(id) END"
    log_df = spark.range(1_000_000).selectExpr(
        "'log' AS log_name", f"{key_expr} AS kafka_key"
    )
    assert rows(find_hot_keys(log_df)) == [
        ("log", "hot", pytest.approx(10_000, abs=1_000), 1_000_000)
    ]
