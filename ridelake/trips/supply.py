"""Join the trip and CDC data to compare hourly trip counts with active driver counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.cdc.envelope import CHANGE_ORDER, change_order, with_image_columns
from ridelake.cdc.source_tables import DRIVERS
from ridelake.functions import utc
from ridelake.functions.values import ascii_lower
from ridelake.operators.keyed import top_row_per_key, union_all
from ridelake.trips.cleaning import with_pickup_borough

_MILLIS_PER_HOUR = 1_000 * utc.SECONDS_PER_HOUR


def supply_and_demand(
    trips: DataFrame, zones: DataFrame, driver_changes: DataFrame
) -> DataFrame:
    """Return trip and active driver counts for each pickup hour and borough that has trips.

    Drivers are counted at the start of the hour. To avoid joining every hour to every driver's
    history, hourly driver deltas are unioned with the demand rows and accumulated with a running
    sum per place. Each window partition has only a few rows per hour, regardless of trip volume.
    """
    demand = (
        with_pickup_borough(trips, zones)
        .filter(F.isnotnull("borough"))
        .groupBy(utc.hour_number("pickup_datetime").alias("hour"), "borough")
        .agg(F.count("*").alias("trip_count"))
        .withColumn("place", _normalize_place_name("borough"))
    )
    supply = F.sum("growth").over(Window.partitionBy("place").orderBy("hour"))
    return (
        union_all([demand, _hourly_driver_deltas(driver_changes)])
        .select(
            F.timestamp_seconds(F.col("hour") * utc.SECONDS_PER_HOUR).alias(
                "pickup_hour"
            ),
            "borough",
            "trip_count",
            F.zeroifnull(supply).alias("active_drivers"),
        )
        .filter(F.isnotnull("trip_count"))
        .withColumn("trips_per_driver", F.try_divide("trip_count", "active_drivers"))
    )


def _normalize_place_name(column_name: str) -> Column:
    return ascii_lower(F.trim(column_name))


def _hourly_driver_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change in active drivers per ``place`` at the start of each ``hour``."""
    ts_ms = F.col("ts_ms")
    is_mid_hour = ts_ms % _MILLIS_PER_HOUR != 0
    effective_hour = utc.floor_div(ts_ms, _MILLIS_PER_HOUR) + is_mid_hour.cast("int")
    changes_with_hour = changes.filter(ts_ms.isNotNull()).select(
        "id", effective_hour.alias("hour"), *CHANGE_ORDER, "op", "after_json"
    )
    # Keep only the latest change per id and hour to bound the row count for hot keys.
    latest_changes = top_row_per_key(changes_with_hour, ["id", "hour"], change_order())
    active_place = F.when(
        (F.col("op") != "d") & F.col("active"), _normalize_place_name("city")
    )
    transitions = with_image_columns(
        latest_changes, DRIVERS, ["city", "active"]
    ).select(
        "hour",
        active_place.alias("entered"),
        F.lag(active_place)
        .over(Window.partitionBy("id").orderBy("hour"))
        .alias("left"),
    )
    deltas = F.stack(F.lit(2), "entered", F.lit(1), "left", F.lit(-1)).alias(
        "place", "step"
    )
    return (
        transitions.filter(~F.equal_null("entered", "left"))
        .select("hour", deltas)
        .filter(F.isnotnull("place"))
        .groupBy("place", "hour")
        .agg(F.sum("step").alias("growth"))
    )
