"""Model queries, each runnable on a folder of input tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridelake.models import anomalies, clusters, fares, flow, forecast
from ridelake.session import checkpoint
from ridelake.sources.inputs import InputFolder
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.trips.queries import derive_gold, derive_trips

# Train/test cutoff: models train on trips before this timestamp and predict from it onwards.
DEFAULT_SPLIT = datetime(2025, 3, 24, tzinfo=timezone.utc)


def fare_model(
    spark: SparkSession, folder: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train the fare model on trips before ``split`` and predict fares for the holdout trips."""
    trips_df = checkpoint(
        derive_trips(InputFolder(spark, folder), "ratecode_id").drop(*POSITION_COLUMNS)
    )
    return fares.score_holdout_trips(trips_df, split)


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's anomaly score from its distance, duration, route and amounts."""
    trips_df = derive_trips(InputFolder(spark, folder), *anomalies.REQUIRED_COLUMNS)
    return anomalies.compute_anomaly_scores(
        checkpoint(trips_df.drop(*POSITION_COLUMNS))
    )


def demand_forecast(
    spark: SparkSession, folder: str, start: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return forecast and actual hourly trip counts per zone for the week from ``start``."""
    return forecast.forecast_week(derive_gold(InputFolder(spark, folder)), start)


def demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return clusters.cluster_locations(derive_trips(InputFolder(spark, folder)))


def flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank locations by their long-run share of cabs using PageRank."""
    inputs = InputFolder(spark, folder)
    return flow.compute_flow_rank(derive_trips(inputs), inputs.zones())
