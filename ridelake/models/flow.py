"""Steady-state distribution of cabs across locations, based on observed trip flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.operators.graphs import page_rank


def compute_flow_rank(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute each location's long-run share of cabs using PageRank weighted by trip counts."""
    flows_df = trips_df.groupBy("pu_location_id", "do_location_id").count().dropna()
    scores_df = page_rank(flows_df.toDF("origin", "target", "weight")).toDF(
        "location_id", "score"
    )
    return scores_df.join(zones_df, "location_id", "left").select(
        "location_id", "zone_name", "score"
    )
