"""Registries of the named lake reports and input audits.

Reports read stored tables to avoid reparsing the logs. Audits need data that the lake doesn't
retain, such as tombstones, duplicate rows and undeclared fields, or a second input to compare with.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.cdc import audits, evolution, history, identity, reconcile, replay
from ridelake.cdc import bronze as change_bronze
from ridelake.cdc import queries as change_queries
from ridelake.cdc.envelope import select_changes
from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import (
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    DECODED_DRIVERS,
    DRIVERS,
    SOURCE_TABLES,
    SourceTable,
)
from ridelake.health import alerts, hindsight, measure
from ridelake.logs import queries as log_queries
from ridelake.models import anomalies, clusters, fares, flow, forecast
from ridelake.operators.keyed import union_with_label
from ridelake.sources.inputs import read_extracts, read_zones
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.streaming import mirrors, monitors
from ridelake.trips import bronze, gold, quality, reports, revenue, silver, supply
from ridelake.trips import queries as trip_queries
from ridelake.trips.cleaning import cast_trip_fields


@dataclass(frozen=True)
class ReportContext:
    """Report inputs. ``at`` is the reference time for point-in-time reports and forecasts."""

    lake: Lake
    at: datetime
    zone_lookup: str | None = None
    source: str | None = None

    def against_source(
        self, compare: Callable[[Mirror, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``compare`` to each mirror and its source table, labelling the results by table."""
        if self.source is None:
            raise ValueError("This report needs the source tables.")
        extracts = read_extracts(self.lake.spark, self.source)
        return reconcile.for_each_mirror(self.lake, extracts, compare)

    def per_source(self, get_table: Callable[[Lake, SourceTable], Table]) -> DataFrame:
        """Union the tables ``get_table`` returns for all sources, labelled by ``source_table``."""
        dfs_by_source = {
            name: get_table(self.lake, source).read()
            for name, source in SOURCE_TABLES.items()
        }
        return union_with_label("source_table", dfs_by_source)

    def changes(self, source: SourceTable | None = None) -> DataFrame:
        """Return the change events for ``source``, or for all source tables if omitted."""
        bronze_df = (
            change_bronze.bronze_table(self.lake, source).read()
            if source
            else self.envelopes
        )
        return select_changes(bronze_df)

    @property
    def envelopes(self) -> DataFrame:
        return self.per_source(change_bronze.bronze_table)

    @property
    def events(self) -> DataFrame:
        return bronze.bronze_table(self.lake).read()

    @property
    def trips(self) -> DataFrame:
        return silver.silver_table(self.lake).read()

    @property
    def gold(self) -> DataFrame:
        return gold.gold_table(self.lake).read()

    @property
    def health(self) -> DataFrame:
        return measure.health_table(self.lake).read()

    @property
    def zones(self) -> DataFrame:
        if self.zone_lookup is None:
            raise ValueError("This report needs the zone lookup.")
        return read_zones(self.lake.spark, self.zone_lookup)


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "image-keys": lambda ctx: evolution.compute_key_statistics(ctx.envelopes),
    "latest-changes": lambda ctx: replay.compact_log(ctx.changes()),
    "customers-as-of": lambda ctx: replay.compute_state_as_of(
        ctx.changes(CUSTOMERS), ctx.at, CUSTOMERS, CUSTOMER_COLUMNS
    ),
    "customers-by-country": lambda ctx: history.count_daily_live_rows(
        ctx.changes(CUSTOMERS), CUSTOMERS, "country"
    ),
    "identity-groups": lambda ctx: identity.identity_groups(ctx.changes(CUSTOMERS)),
    "decoded-drivers": lambda ctx: replay.compute_final_state(
        ctx.changes(DRIVERS), DECODED_DRIVERS
    ),
    "column-changes": lambda ctx: history.get_column_changes(
        ctx.changes(DRIVERS), DECODED_DRIVERS, history.AUDITED_DRIVER_COLUMNS
    ),
    "daily-commits": lambda ctx: history.daily_commits(ctx.changes()),
    "sequence-anomalies": lambda ctx: audits.sequence_anomalies(ctx.changes()),
    "out-of-order-changes": lambda ctx: audits.find_out_of_order_changes(ctx.changes()),
    "changed-ids": lambda ctx: audits.estimate_changed_ids(ctx.changes()),
    "differing-rows": lambda ctx: ctx.against_source(reconcile.audit_stored),
    "range-checksums": lambda ctx: ctx.against_source(reconcile.stored_checksums),
    "number-profiles": lambda ctx: quality.profile_numeric_columns(ctx.events),
    "duplicate-trips": lambda ctx: quality.find_duplicate_groups(
        cast_trip_fields(ctx.events)
    ),
    "arrival-delays": lambda ctx: quality.arrival_delays(cast_trip_fields(ctx.events)),
    "unmatched-locations": lambda ctx: quality.unmatched_locations(
        ctx.trips, ctx.zones
    ),
    "layer-consistency": lambda ctx: quality.reconcile_layers(
        cast_trip_fields(ctx.events), ctx.trips, ctx.gold
    ),
    "top-revenue": lambda ctx: reports.top_revenue(ctx.gold),
    "top-zones": lambda ctx: reports.top_zones_daily(ctx.gold),
    "rolling-demand": lambda ctx: reports.rolling_demand(ctx.gold),
    "boroughs": lambda ctx: reports.borough_rollup(ctx.trips, ctx.zones),
    "routes": lambda ctx: reports.route_matrix(ctx.trips),
    "vendor-revenue": lambda ctx: revenue.vendor_revenue(ctx.trips),
    "net-revenue": lambda ctx: revenue.net_of_refunds(cast_trip_fields(ctx.events)),
    "unexplained-amounts": lambda ctx: revenue.unexplained_amounts(ctx.trips),
    "fare-quantiles": lambda ctx: reports.fare_quantiles(ctx.trips),
    "supply-and-demand": lambda ctx: supply.supply_and_demand(
        ctx.trips, ctx.zones, ctx.changes(DRIVERS)
    ),
    "expected-fares": lambda ctx: fares.score_holdout_trips(ctx.trips, ctx.at),
    "anomaly-scores": lambda ctx: anomalies.compute_anomaly_scores(ctx.trips),
    "demand-forecast": lambda ctx: forecast.forecast_week(ctx.gold, ctx.at),
    "demand-clusters": lambda ctx: clusters.cluster_locations(ctx.trips),
    "flow-rank": lambda ctx: flow.compute_flow_rank(ctx.trips, ctx.zones),
    "active-alerts": lambda ctx: alerts.active_alerts(ctx.health),
    "drift-runs": lambda ctx: alerts.drift_runs(ctx.health),
    "recent-runs": lambda ctx: alerts.recent_runs(ctx.health),
    "average-lag": lambda ctx: alerts.compute_average_lag(ctx.health),
    "incidents": lambda ctx: alerts.find_incidents(ctx.health),
    "schedule-gaps": lambda ctx: alerts.schedule_gaps(ctx.health),
    "recomputed-runs": lambda ctx: hindsight.backfill(ctx.envelopes, ctx.health),
    "missed-events": lambda ctx: hindsight.missed_events(ctx.envelopes, ctx.health),
    "change-counts": lambda ctx: ctx.per_source(monitors.counts_table),
    "silences": lambda ctx: monitors.detect_activity_gaps(
        ctx.per_source(monitors.signs_of_life_table)
    ),
    "fleet": lambda ctx: mirrors.read_fleet_summary(ctx.lake),
}

AUDITS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "offsets": log_queries.offset_audit,
    "backlog": log_queries.advance_marks,
    "hot-keys": log_queries.approx_hot_keys,
    "moved-keys": log_queries.moved_keys,
    "newest-records": change_queries.newest_bronze_row,
    "declared-columns": change_queries.declared_columns,
    "capture-lag": change_queries.approx_capture_lag,
    "deletes": change_queries.delete_audit,
    "differing-rows": change_queries.reconcile_rows,
    "field-drift": trip_queries.field_drift,
    "deliveries": trip_queries.delivery_audit,
}
