"""Compare every job that has an exact SQL equivalent against that reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from ridelake.cdc import queries as cdc
from ridelake.health import queries as health
from ridelake.logs import queries as logs
from ridelake.plain_sql import load_statement
from ridelake.plans import queries as plans
from ridelake.streaming import queries as streaming
from ridelake.trips import queries as trips
from tests.support.compare import assert_same_rows, run_sql
from tests.support.settings import disable_partition_coalescing, without_broadcasts

STATEMENTS = {
    cdc.bronze_ingest: "change_bronze",
    cdc.bronze_from_offsets: "change_bronze_above_marks",
    cdc.newest_bronze_row: "newest_bronze_rows",
    cdc.reject_quarantine: "change_rejects",
    cdc.silver_customers: "mirrored_customers",
    cdc.silver_drivers: "mirrored_drivers",
    cdc.drivers_decoded: "decoded_drivers",
    cdc.key_discovery: "image_keys",
    cdc.declared_columns: "declared_columns",
    cdc.schema_evolution: "mirror_columns",
    cdc.latest_change_per_id: "last_change_per_id",
    cdc.partial_image_merge: "customers_from_partial_images",
    cdc.state_as_of: "customers_at_cutoff",
    cdc.commit_history: "daily_commits",
    cdc.rollback_to_marks: "mirrored_drivers_at_marks",
    cdc.version_diff: "customer_changes_since_marks",
    cdc.mirror_change_feed: "driver_changes_since_marks",
    cdc.reconcile_rows: "mirror_disagreements",
    cdc.range_checksums: "agreeing_id_ranges",
    cdc.resync_from_source: "customer_repairs",
    cdc.delete_audit: "deleted_ids",
    cdc.sequence_anomalies: "sequence_anomalies",
    cdc.out_of_order_changes: "overtaken_changes",
    cdc.column_changes: "changed_columns",
    cdc.customer_version_history: "customer_versions",
    cdc.customer_daily_by_country: "daily_customers_by_country",
    cdc.customer_identity_groups: "identity_groups",
    streaming.trip_bronze: "trip_bronze",
    trips.silver_merge: "trip_silver",
    trips.gold_hourly: "trip_gold",
    trips.file_backfill: "backfilled_trips",
    trips.reject_quarantine: "trip_rejects",
    trips.quarantine_replay: "replay_outcomes",
    trips.bronze_profile: "number_profiles",
    trips.field_drift: "sent_fields",
    trips.duplicate_groups: "resent_trips",
    trips.unmatched_zones: "unmatched_locations",
    trips.arrival_delay: "arrival_delays",
    trips.delivery_audit: "file_deliveries",
    trips.layer_consistency: "rows_by_layer",
    trips.route_matrix: "routes",
    trips.vendor_revenue: "vendor_revenue",
    trips.net_revenue: "net_revenue",
    trips.unexplained_amounts: "unexplained_amounts",
    trips.gold_refresh_touched_days: "trip_gold_with_touched_days",
    trips.top_revenue: "top_revenue_hours",
    trips.top_zones_daily: "top_daily_zones",
    trips.rolling_demand: "rolling_demand",
    trips.borough_rollup: "borough_totals",
    trips.supply_vs_demand: "supply_and_demand",
    health.run_append: "next_health_row",
    health.alerts_refresh: "runs_with_alerts",
    health.drift_gate: "row_count_drift",
    health.active_alerts: "alerting_runs",
    health.drift_runs: "drifted_runs",
    health.average_recent_lag: "average_recent_lag",
    health.recent_runs: "recent_runs",
    health.alert_incidents: "alert_incidents",
    health.schedule_gaps: "schedule_gaps",
    health.backfill: "recomputed_runs",
    health.missed_events: "missed_events",
    logs.offset_audit: "offset_gaps",
    logs.moved_keys: "moved_keys",
    logs.advance_marks: "offset_backlog",
    streaming.trip_silver: "trip_silver",
    streaming.trip_gold: "trip_gold",
    streaming.cdc_mirrors: "mirror_rows_with_last_change",
    streaming.change_counts: "quarter_hour_counts",
    streaming.source_silence: "silences",
    streaming.fleet_by_city: "fleet_by_city",
    plans.full_run: "table_sizes",
}

# Small jobs leave most cores idle, so run several concurrently.
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future for each selected job. The edge-case dataset uses the large-data code paths."""
    data_dir = request.getfixturevalue(tables)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_queries = [case["query"] for case in cases if case["tables"] == tables]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ExitStack() as stack:
        if tables == "awkward":
            stack.enter_context(disable_partition_coalescing(spark))
            stack.enter_context(without_broadcasts(spark))
        pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize(
    "query",
    STATEMENTS,
    ids=lambda query: f"{query.__module__.split('.')[1]}.{query.__name__}",
)
def test_job_matches_reference_sql(request, tables, results, query):
    expected = run_sql(
        load_statement(STATEMENTS[query]), request.getfixturevalue(tables)
    )
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[query].result(), expected)
