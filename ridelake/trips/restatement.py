"""Apply a corrected zone lookup to stored trips, which incremental merges would not reprocess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import date_sql, hour_start
from ridelake.operators.bounded import collect_at_most
from ridelake.operators.keyed import union_all
from ridelake.session import checkpoint
from ridelake.storage.lake import Lake
from ridelake.trips import gold, silver
from ridelake.trips.cleaning import with_zone_names

_GOLD_KEY = ["pickup_hour", "pickup_zone"]


def restate_zones(lake: Lake, zones: DataFrame) -> DataFrame:
    """Update the zone names of all silver trips from ``zones`` and refresh gold.

    Only partitions with stale names are rewritten; bronze and the saved offsets are unchanged.
    Returns the gold rows that gained or lost trips, with trip counts and revenue before and after.
    """
    trips_table = silver.silver_table(lake)
    totals_table = gold.gold_table(lake)
    gold.refresh(lake)
    base = trips_table.ensure()
    gold_before = totals_table.current()
    zone_changes = checkpoint(
        _refresh_zone_names(trips_table.read(base), zones)
        .filter("NOT (old_pickup <=> pickup_zone AND old_dropoff <=> dropoff_zone)")
        .select(
            hour_start("pickup_datetime").alias("pickup_hour"),
            "old_pickup",
            "pickup_zone",
        )
        .distinct()
    )
    stale_days_df = zone_changes.selectExpr(
        f"string({date_sql('pickup_hour')})"
    ).distinct()
    stale_days = {
        day for (day,) in collect_at_most(stale_days_df, len(base.folders), "days")
    }
    if stale_days:
        trips_table.replace_partitions(
            base, _refresh_zone_names(trips_table.read(base, stale_days), zones)
        )
        gold.refresh(lake)

    old_and_new_zones = F.explode(F.array("old_pickup", "pickup_zone")).alias(
        "pickup_zone"
    )
    affected_keys = zone_changes.filter("NOT old_pickup <=> pickup_zone").select(
        "pickup_hour", old_and_new_zones
    )
    versions = {"before": gold_before, "after": totals_table.current()}
    snapshots = (
        totals_table.read(version, stale_days).selectExpr(
            *_GOLD_KEY,
            f"trip_count AS trips_{suffix}",
            f"total_revenue AS revenue_{suffix}",
        )
        for suffix, version in versions.items()
    )
    return (
        union_all([affected_keys.withColumn("moved", F.lit(True)), *snapshots])
        .groupBy(*_GOLD_KEY)
        .agg(
            *(
                F.zeroifnull(F.max(f"trips_{suffix}")).alias(f"trips_{suffix}")
                for suffix in versions
            ),
            *(
                F.max(f"revenue_{suffix}").alias(f"revenue_{suffix}")
                for suffix in versions
            ),
            F.bool_or("moved").alias("moved"),
        )
        .filter("moved")
        .drop("moved")
    )


def _refresh_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    column_renames = {"pickup_zone": "old_pickup", "dropoff_zone": "old_dropoff"}
    return with_zone_names(trips.withColumnsRenamed(column_renames), zones)
