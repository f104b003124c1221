"""Gold trip layer: trip counts and revenue per pickup hour and zone, partitioned by pickup date."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import date_sql, hour_start
from ridelake.operators.bounded import collect_at_most
from ridelake.operators.keyed import union_all
from ridelake.session import checkpoint
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.storage.versions import PartitionSpec, Progress, group_by_partition
from ridelake.trips.silver import silver_table

# Gold schema: the grouping keys (hour and zone), followed by their aggregates.
GOLD_COLUMNS = """
    pickup_hour timestamp, pickup_zone string,
    trip_count bigint, avg_fare double, avg_distance double, total_revenue double
"""
_AMOUNT_COLUMNS = ("fare_amount", "trip_distance", "total_amount")
# A sum retains enough precision as long as subtracted amounts stay below this multiple of it.
_SAFE_SUBTRACTION_LIMIT = 1_000


def gold_table(lake: Lake) -> Table:
    """Return the hourly totals table. Each daily partition has at most 24 rows per zone."""
    by_pickup_day = PartitionSpec("pickup_date", date_sql("pickup_hour"), bounded=True)
    return Table(lake.location("gold_trips"), GOLD_COLUMNS, by_pickup_day)


def aggregate_hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate silver trips by pickup hour and zone. Null zones form one group per hour."""
    return trips.groupBy(
        hour_start("pickup_datetime").alias("pickup_hour"), "pickup_zone"
    ).agg(
        F.count("*").alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("total_revenue"),
    )


def refresh(lake: Lake) -> set[str]:
    """Incrementally refresh gold from the silver table and return the replaced partition dates.

    Only partitions changed in silver since the last refresh are replaced. For append-only changes,
    new trips are added to the stored totals and superseded records are subtracted. Rewritten
    partitions are recomputed, and partitions deleted from silver are deleted from gold.
    """
    silver = silver_table(lake)
    gold = gold_table(lake)
    base, source = gold.ensure(), silver.current()
    last_processed = base.progress.version
    changed_days = silver.partitions_changed(last_processed, source)
    if not changed_days:
        return changed_days
    recompute_days = set(changed_days)
    incremental_totals = []
    if last_processed is not None:
        previous = silver.version(last_processed)
        rewritten = group_by_partition(set(previous.folders) - set(source.folders))
        if (
            appended_days := changed_days
            & group_by_partition(previous.folders).keys() - rewritten.keys()
        ):
            before, after = silver.changed(previous, source, appended_days)
            adjusted, unsafe_days = _apply_trip_deltas(
                gold.read(base, appended_days), before, after, len(appended_days)
            )
            recompute_days = changed_days - appended_days | unsafe_days
            incremental_totals = [adjusted]
    totals = union_all(
        [
            *incremental_totals,
            aggregate_hourly_totals(silver.read(source, recompute_days)),
        ]
    )
    gold.replace_partitions(
        base, totals, changed_days, progress=Progress(source.number)
    )
    return changed_days


def _apply_trip_deltas(
    stored_totals: DataFrame, before: DataFrame, after: DataFrame, day_count: int
) -> tuple[DataFrame, set[str]]:
    """Subtract the ``before`` trips from ``stored_totals`` and add the ``after`` trips.

    Also returns the days excluded from the result for recomputation, where subtracting an extreme
    amount or a group's only revenue would leave an unreliable sum.
    """
    group_keys = ["pickup_hour", "pickup_zone"]
    trip_count = F.col("trip_count")
    signed_trips = before.withColumn("sign", F.lit(-1)).union(
        after.withColumn("sign", F.lit(1))
    )
    deltas = (
        signed_trips.groupBy(
            hour_start("pickup_datetime").alias("pickup_hour"),
            "pickup_zone",
            *_AMOUNT_COLUMNS,
        )
        .agg(F.sum("sign").alias("trip_count"))
        .filter(trip_count != 0)
        .select(
            *group_keys,
            trip_count,
            *((trip_count * F.col(name)).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )
    stored_sums = stored_totals.select(
        *group_keys,
        trip_count,
        trip_count * F.col("avg_fare"),
        trip_count * F.col("avg_distance"),
        "total_revenue",
    )
    unsafe_conditions = (
        F.isnan(F.sum(name) * 0)
        | (
            F.max(F.when(trip_count < 0, F.abs(name)))
            >= _SAFE_SUBTRACTION_LIMIT * F.abs(F.sum(name))
        )
        for name in _AMOUNT_COLUMNS
    )
    totals = checkpoint(
        deltas.union(stored_sums)
        .groupBy(*group_keys)
        .agg(
            F.sum(trip_count).alias("trip_count"),
            F.try_divide(F.sum("fare_amount"), F.sum(trip_count)).alias("avg_fare"),
            F.try_divide(F.sum("trip_distance"), F.sum(trip_count)).alias(
                "avg_distance"
            ),
            F.sum("total_amount").alias("total_revenue"),
            reduce(or_, unsafe_conditions).alias("unsafe"),
        )
    )
    pickup_date = F.expr(date_sql("pickup_hour")).cast("string")
    unsafe_rows = collect_at_most(
        totals.filter("unsafe").select(pickup_date).distinct(), day_count, "days"
    )
    unsafe_days = {day for (day,) in unsafe_rows}
    return (
        totals.filter(~pickup_date.isin(unsafe_days) & (trip_count > 0)).drop("unsafe"),
        unsafe_days,
    )
