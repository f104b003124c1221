"""Linear fare model: a base amount plus a price per mile and per minute.

Each rate code gets its own tariff, so flat fares are modelled too. A ridge penalty shrinks rate
codes with few trips towards the standard tariff, which is fitted on all trips. Training uses
iteratively reweighted least squares (IRLS): each iteration aggregates the normal equations and
downweights trips with large residuals. This keeps incorrect charges from biasing the tariff they
are compared against.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import timestamp_literal, seconds_between
from ridelake.operators.bounded import collect_at_most
from ridelake.operators.quantiles import approximate_quantiles
from ridelake.trips.cleaning import TRIP_KEY

MAX_RATE_CODES = 100_000

# Stop once an iteration changes the average prediction by at most this fraction of the median fare.
_CONVERGENCE_TOLERANCE = 0.005
# A distance or duration above this multiple of the 95th percentile is treated as a meter error.
_OUTLIER_FACTOR = 5
# A trip gets half weight when its residual equals this fraction of the median fare.
_HALF_WEIGHT_ERROR = 0.1

Tariff = tuple[float, float, float]
"""Regression coefficients: base amount, price per median distance and price per median duration."""


@dataclass(frozen=True)
class TripLengthStats:
    """Median and outlier threshold for trip distance or duration."""

    typical: float
    limit: float

    def relative(self, value: Column) -> Column:
        """Divide ``value`` by the median; return null if it is outside ``(0, limit]``."""
        return F.when((value > 0) & (value <= self.limit), value / self.typical)


@dataclass(frozen=True)
class FareModel:
    """Tariffs for the rate codes seen in training, with ``standard`` as the fallback."""

    distance: TripLengthStats
    duration: TripLengthStats
    standard: Tariff
    by_rate_code: Mapping[int, Tariff] = field(default_factory=dict)

    def with_terms(self, trips_df: DataFrame) -> DataFrame:
        """Add the ``terms`` features, imputing an invalid distance or duration from the other."""
        distance = self.distance.relative(F.col("trip_distance"))
        duration = self.duration.relative(_seconds())
        one = F.lit(1.0)
        features = F.coalesce(distance, duration, one), F.coalesce(
            duration, distance, one
        )
        return trips_df.withColumn("terms", F.array(one, *features))

    def with_fare(self, trips_df: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_fare`` computed from the ``terms`` column."""
        coefficients = F.lit(list(self.standard))
        if self.by_rate_code:
            codes, tariffs = zip(*self.by_rate_code.items())
            tariffs_df = trips_df.sparkSession.createDataFrame(
                pa.table({"code": codes, "own": tariffs})
            )
            trips_df = trips_df.join(
                F.broadcast(tariffs_df), F.col("ratecode_id") == F.col("code"), "left"
            )
            coefficients = F.coalesce("own", coefficients)
        charges = (
            coefficients[i] * F.col("terms")[i] for i in range(len(self.standard))
        )
        fare = F.greatest(sum(charges), F.lit(0.0))
        return trips_df.withColumn("predicted_fare", fare).drop("code", "own")

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``predicted_fare`` without using any of the trip's monetary columns."""
        return self.with_fare(self.with_terms(trips_df)).drop("terms")


def fit(trips_df: DataFrame) -> FareModel | None:
    """Fit the fare model, scanning ``trips_df`` several times; return None if it is empty."""
    quantiles = trips_df.agg(
        *approximate_quantiles("fare_amount", fare=0.5),
        *approximate_quantiles("trip_distance", miles=0.5, many_miles=0.95),
        *approximate_quantiles(
            F.when(_seconds() > 0, _seconds()), seconds=0.5, many_seconds=0.95
        ),
    ).first()
    if quantiles.fare is None:
        return None
    model = FareModel(
        distance=TripLengthStats(
            quantiles.miles, _OUTLIER_FACTOR * quantiles.many_miles
        ),
        duration=TripLengthStats(
            quantiles.seconds or 1.0, _OUTLIER_FACTOR * (quantiles.many_seconds or 0.0)
        ),
        standard=(0.0, quantiles.fare / 2, quantiles.fare / 2),
    )
    features_df = model.with_terms(trips_df)
    median_fare = quantiles.fare or 1.0
    while True:
        model, mean_change = _refit(
            model, features_df, tolerance=_HALF_WEIGHT_ERROR * median_fare
        )
        if not mean_change > _CONVERGENCE_TOLERANCE * median_fare:
            return model


def predict_fares(train_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add ``predicted_fare`` to ``trips_df`` (null if no training data)."""
    model = fit(train_df)
    if model is None:
        return trips_df.withColumn("predicted_fare", F.lit(None).cast("double"))
    return model.predict(trips_df)


def score_holdout_trips(trips_df: DataFrame, split: datetime) -> DataFrame:
    """Train on trips before ``split`` and return actual and predicted fares from ``split`` on."""
    is_train = F.col("pickup_datetime") < timestamp_literal(split)
    scored_df = predict_fares(trips_df.filter(is_train), trips_df.filter(~is_train))
    return scored_df.select(*TRIP_KEY, "fare_amount", "predicted_fare")


def _seconds() -> Column:
    return seconds_between("pickup_datetime", "dropoff_datetime")


def _refit(
    model: FareModel, features_df: DataFrame, tolerance: float
) -> tuple[FareModel, float]:
    """Run one IRLS iteration; return the updated model and the average change in predicted fare."""
    weight = 1 / (
        1 + ((F.col("fare_amount") - F.col("predicted_fare")) / tolerance) ** 2
    )
    terms = [f"terms[{i}]" for i in range(len(model.standard))]
    weighted_sums = [
        F.expr(f"sum(weight * {a} * {b})")
        for a in terms
        for b in (*terms, "fare_amount")
    ]
    # Each trip contributes to its own rate code and, under a null code, to the standard tariff. Its
    # weight is computed separately for each, so flat fares are outliers for the standard tariff.
    exploded_codes = F.explode(F.array_distinct(F.array(F.lit(None), "ratecode_id")))
    stats_df = (
        model.with_fare(features_df.withColumn("ratecode_id", exploded_codes))
        .withColumn("weight", weight)
        .groupBy("ratecode_id")
        .agg(F.count("*"), F.array(*weighted_sums))
    )
    stats_rows = collect_at_most(stats_df, MAX_RATE_CODES, "rate codes")
    counts = {code: count for code, count, _ in stats_rows}
    equations = {code: np.reshape(values, (3, 4)) for code, _, values in stats_rows}
    standard = _solve_ridge(equations[None], model.standard, ridge=0)
    tariffs = {
        code: _solve_ridge(equations[code], standard, counts[code] ** -2)
        for code in counts
    }

    def compute_rms_change(code: int | None) -> float:
        delta = np.subtract(tariffs[code], model.by_rate_code.get(code, model.standard))
        gram_matrix = equations[code][:, :3]
        return np.sqrt(abs(delta @ gram_matrix @ delta) / (gram_matrix[0, 0] or 1))

    mean_change = np.average(
        [compute_rms_change(code) for code in counts], weights=list(counts.values())
    )
    del tariffs[None]
    return replace(model, standard=standard, by_rate_code=tariffs), mean_change


def _solve_ridge(equations: np.ndarray, prior: Tariff, ridge: float) -> Tariff:
    lhs = equations[:, :3] + ridge * np.eye(3)
    rhs = equations[:, 3] + ridge * np.array(prior)
    return tuple(np.linalg.lstsq(lhs, rhs, rcond=1e-9)[0].tolist())
