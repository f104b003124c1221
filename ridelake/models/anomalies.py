"""Anomaly scoring for valid trips, based on cross-field consistency.

Validation checks each field on its own, so it accepts a 4,800 mile trip that took eight minutes.
Five signals compare related values: distance vs. the route's typical distance, duration vs.
distance, fare vs. predicted fare, tip vs. fare, and total vs. the sum of the charges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import seconds_between
from ridelake.models.fares import predict_fares
from ridelake.operators.bounded import join_lookup
from ridelake.operators.quantiles import SKETCH_ACCURACY
from ridelake.session import materialize_with_counts
from ridelake.trips.cleaning import TRIP_KEY
from ridelake.trips.revenue import CHARGES, sum_amounts

REQUIRED_COLUMNS = ("ratecode_id", "total_amount", *CHARGES)
ANOMALY_THRESHOLD = 6.0

_OUTPUT_COLUMNS = (
    *TRIP_KEY,
    "ratecode_id",
    "trip_distance",
    "fare_amount",
    "predicted_fare",
)
_ROUTE_KEY = ["origin", "target"]
# Trip counts at which a route's or rate code's own statistics get the same weight as the prior.
_ROUTE_PRIOR_TRIPS, _RATE_CODE_PRIOR_TRIPS = 2, 20
_DECILES = [0.1, 0.5, 0.9]
# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_NORMAL_INTERDECILE_RANGE = 2.563
# Signals are log ratios; treat a deviation of 0.1 as normal even if it is never observed.
_MIN_SPREAD = 0.1


def compute_anomaly_scores(trips_df: DataFrame) -> DataFrame:
    """Compute each trip's five deviations, combined ``anomaly_score`` and ``main_signal``.

    Deviations are robust z-scores within the trip's rate code, so negotiated fares may vary more
    than metered ones. Estimates for rare routes and rate codes are shrunk towards pooled priors.
    A deviation defaults to 0 only for missing values. ``trips_df`` is scanned several times.
    """
    signals = _signal_columns()
    routes_df, route_count = materialize_with_counts(
        _estimate_route_distances(trips_df)
    )
    enriched_df = join_lookup(
        _with_route_key(predict_fares(trips_df, trips_df)),
        routes_df,
        _ROUTE_KEY,
        route_count,
    )
    deviations_df = _compute_robust_z_scores(
        enriched_df.withColumns(signals), list(signals)
    )
    abs_z_scores = {name: F.abs(f"{name}_deviation") for name in signals}
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    max_deviation = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("signal"))
            for name, z in abs_z_scores.items()
        )
    )
    return deviations_df.withColumns(
        {
            "anomaly_score": score,
            "main_signal": max_deviation["signal"],
            "is_anomaly": score > ANOMALY_THRESHOLD,
        }
    )


def _signal_columns() -> dict[str, Column]:
    def log_ratio(value: Column, baseline: Column) -> Column:
        return _safe_log(value) - _safe_log(baseline)

    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    minutes = seconds_between("pickup_datetime", "dropoff_datetime") / 60
    return {
        "distance": _safe_log(miles) - F.col("usual_distance"),
        "duration": log_ratio(minutes, miles),
        "fare": log_ratio(fare, F.col("predicted_fare")),
        "tip": log_ratio(fare + F.col("tip_amount"), fare),
        "total": log_ratio(F.col("total_amount"), sum_amounts(*CHARGES)),
    }


def _safe_log(value: Column) -> Column:
    """Apply a log-like transform (clipped asinh) that accepts values <= 0 and is always finite."""
    return F.signum(value) * F.asinh(F.least(F.abs(value), F.lit(1e100)))


def _null_safe_join_key(code: str) -> Column:
    """Replace nulls in a 32-bit code with an out-of-range sentinel so they match in joins."""
    return F.coalesce(F.col(code), F.lit(2**32))


def _with_route_key(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumns(
        dict(
            zip(
                _ROUTE_KEY,
                map(_null_safe_join_key, ["pu_location_id", "do_location_id"]),
            )
        )
    )


def _shrink_to_prior(
    estimate: Column, trip_count: Column, prior: Column | float, prior_trips: int
) -> Column:
    return (trip_count * F.zeroifnull(estimate) + prior_trips * prior) / (
        trip_count + prior_trips
    )


def _estimate_route_distances(trips_df: DataFrame) -> DataFrame:
    """Shrink each route's median log distance towards a prior from endpoint and global medians."""
    median = F.percentile_approx(
        _safe_log(F.col("trip_distance")), 0.5, SKETCH_ACCURACY
    )
    stats_df, stats_count = materialize_with_counts(
        _with_route_key(trips_df)
        .cube(*_ROUTE_KEY)
        .agg(F.count("*").alias("trips"), median.alias("median"))
    )
    routes_df = stats_df.dropna(subset=_ROUTE_KEY)
    group_stats = (F.col("median"), F.col("trips"))
    global_stats_df = stats_df.filter("origin IS NULL AND target IS NULL")
    global_median = global_stats_df.agg(F.zeroifnull(F.first("median"))).first()[0]
    for endpoint, other_endpoint in (_ROUTE_KEY, _ROUTE_KEY[::-1]):
        shift = (
            _shrink_to_prior(*group_stats, global_median, _ROUTE_PRIOR_TRIPS)
            - global_median
        ).alias(f"{endpoint}_shift")
        routes_df = join_lookup(
            routes_df,
            stats_df.filter(F.isnull(other_endpoint)).select(endpoint, shift),
            [endpoint],
            stats_count,
        )
    route_prior = global_median + F.col("origin_shift") + F.col("target_shift")
    expected_distance = _shrink_to_prior(*group_stats, route_prior, _ROUTE_PRIOR_TRIPS)
    return routes_df.select(*_ROUTE_KEY, expected_distance.alias("usual_distance"))


def _compute_robust_z_scores(
    signals_df: DataFrame, signals: Sequence[str]
) -> DataFrame:
    keyed_df = signals_df.withColumn("code", _null_safe_join_key("ratecode_id"))
    deciles = (
        F.percentile_approx(s, _DECILES, SKETCH_ACCURACY).alias(s) for s in signals
    )
    counts = (F.count(name).alias(f"{name}_trips") for name in signals)
    stats_df, stats_count = materialize_with_counts(
        keyed_df.rollup("code").agg(*deciles, *counts)
    )
    global_deciles = (
        stats_df.filter(F.isnull("code")).agg(*map(F.first, signals)).first()
    )

    def build_baseline(name: str, prior_deciles: Sequence[float] | None) -> Column:
        p10, median, p90 = (
            _shrink_to_prior(
                F.col(name)[i], F.col(f"{name}_trips"), decile, _RATE_CODE_PRIOR_TRIPS
            )
            for i, decile in enumerate(prior_deciles or [0.0] * len(_DECILES))
        )
        spread = F.greatest((p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(_MIN_SPREAD))
        return F.struct(median.alias("middle"), spread.alias("spread")).alias(
            f"{name}_yardstick"
        )

    def compute_z_score(name: str) -> Column:
        baseline = F.col(f"{name}_yardstick")
        return F.zeroifnull((F.col(name) - baseline.middle) / baseline.spread).alias(
            f"{name}_deviation"
        )

    baselines_df = stats_df.select(
        "code", *map(build_baseline, signals, global_deciles)
    )
    return join_lookup(keyed_df, baselines_df, ["code"], stats_count).select(
        *_OUTPUT_COLUMNS, *map(compute_z_score, signals)
    )
