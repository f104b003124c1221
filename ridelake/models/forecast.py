"""Week-ahead forecast of hourly trip counts per zone.

Hours are bucketed into 48 slots by hour of day and weekday or weekend. A zone's prior is the
citywide demand profile scaled by the zone's share of trips. Its own counts gain weight as they
grow, which avoids overfitting low-volume zones to a handful of trips. The full history is used,
with exponentially decaying weights and a four-week half-life.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import utc
from ridelake.functions.utc import HOURS_PER_DAY, HOURS_PER_WEEK
from ridelake.session import checkpoint

_SLOT_COUNT = 2 * HOURS_PER_DAY
_HALF_LIFE_DAYS = 28
# Weight floor, so that days from years ago (mostly misdated trips) don't decay to zero.
_MIN_WEIGHT = 1e-6
# Trip count at which a zone's own history for a slot gets the same weight as the citywide prior.
_PRIOR_TRIPS = 4.0
# The Unix epoch was a Thursday, which is day 3 when Monday is day 0.
_FIRST_WEEKDAY, _SATURDAY = 3, 5


class CityDemandProfile(NamedTuple):
    """Decay-weighted citywide demand: total trips, plus observed hours and trip rate per slot."""

    trips: float
    hours_seen: list[float]
    trips_per_hour: list[float]


def forecast_week(gold_df: DataFrame, start: datetime) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per zone for the 168 hours from ``start``.

    Trains only on hours before ``start``. Null zones and zones with no such history are excluded.
    """
    start_hour = utc.epoch_micros(start) // (utc.SECONDS_PER_HOUR * 1_000_000)
    hour = F.col("hour")
    slot = _time_slot(F.col("hour"))
    counts_df = checkpoint(
        gold_df.filter(F.isnotnull("pickup_zone")).select(
            "pickup_zone", utc.hour_number("pickup_hour").alias("hour"), "trip_count"
        )
    )
    history_df = counts_df.filter(hour < start_hour)
    city_profile = _fit_city_profile(history_df, start_hour)
    zone_profiles_df = (
        history_df.groupBy("pickup_zone", slot.alias("slot"))
        .agg(F.sum(_decay_weight(start_hour) * F.col("trip_count")).alias("trips"))
        .groupBy("pickup_zone")
        .agg(
            (F.sum("trips") / (city_profile.trips or 1)).alias("share"),
            F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias(
                "trips_by_slot"
            ),
        )
    )
    prior = F.col("share") * F.lit(city_profile.trips_per_hour)[slot]
    observed = F.try_element_at("trips_by_slot", slot)
    expected = prior * F.lit(city_profile.hours_seen)[slot]
    forecast = (
        prior * (F.zeroifnull(observed) + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    )
    forecast_hours = F.sequence(
        F.lit(start_hour).cast("bigint"), F.lit(start_hour + HOURS_PER_WEEK - 1)
    )
    return (
        zone_profiles_df.withColumn("hour", F.explode(forecast_hours))
        .select("pickup_zone", hour, forecast.alias("forecast_trips"))
        .join(counts_df.filter(hour >= start_hour), ["pickup_zone", "hour"], "left")
        .select(
            "pickup_zone",
            F.timestamp_seconds(hour * utc.SECONDS_PER_HOUR).alias("pickup_hour"),
            F.zeroifnull("trip_count").alias("actual_trips"),
            "forecast_trips",
        )
    )


def _time_slot(hour: Column) -> Column:
    day_of_week = F.pmod(F.floor(hour / HOURS_PER_DAY) + _FIRST_WEEKDAY, 7)
    is_weekend = (day_of_week >= _SATURDAY).cast("int")
    return F.pmod(hour, HOURS_PER_DAY).cast("int") + HOURS_PER_DAY * is_weekend


def _decay_weight(end_hour: int) -> Column:
    age_days = end_hour // HOURS_PER_DAY - F.floor(F.col("hour") / HOURS_PER_DAY)
    return F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(_MIN_WEIGHT))


def _fit_city_profile(history_df: DataFrame, end_hour: int) -> CityDemandProfile:
    """Fit the citywide demand profile, collecting only one row per slot to the driver.

    Every hour of a day with at least one trip counts as observed.
    """
    hour = F.col("hour")
    weight = _decay_weight(end_hour)
    observed_hours_df = (
        history_df.select((hour - F.pmod(hour, HOURS_PER_DAY)).alias("hour"))
        .distinct()
        .select(F.explode(F.sequence(hour, hour + HOURS_PER_DAY - 1)).alias("hour"))
        .filter(hour < end_hour)
    )
    slot_totals_df = (
        history_df.select(hour, "trip_count", F.lit(0).alias("hours"))
        .union(observed_hours_df.select(hour, F.lit(0), F.lit(1)))
        .groupBy(_time_slot(hour))
        .agg(F.sum(weight * F.col("trip_count")), F.sum(weight * F.col("hours")))
    )
    trips, hours_seen = np.zeros((2, _SLOT_COUNT))
    for slot, slot_trips, slot_hours in slot_totals_df.collect():
        trips[slot], hours_seen[slot] = slot_trips, slot_hours
    rates = np.divide(
        trips, hours_seen, out=np.zeros(_SLOT_COUNT), where=hours_seen > 0
    )
    # Unobserved weekend slots fall back to the weekday rate for the same hour, and vice versa.
    rates = np.where(hours_seen > 0, rates, np.roll(rates, HOURS_PER_DAY))
    return CityDemandProfile(float(trips.sum()), hours_seen.tolist(), rates.tolist())
