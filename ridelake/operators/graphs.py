"""Iterative graph algorithms implemented with joins and aggregations."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.bounded import join_lookup
from ridelake.session import checkpoint, materialize, materialize_with_counts

_EDGES_PER_TASK = 100_000
_WALK_STEPS_PER_CHECK = 6
_VISIT_COLUMNS = [f"visits_{step}" for step in range(_WALK_STEPS_PER_CHECK + 1)]


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links_df`` is an edge list with integer columns ``a`` and ``b``. In each iteration, every node
    picks its smallest neighbour as its parent and reattaches its other edges to that parent.
    Pointer jumping then moves all edges one level towards the root. Path lengths halve and the
    edge count never grows.
    """
    edges_df, edge_count = materialize_with_counts(
        _canonicalize_edges(links_df.withColumn("moved", F.lit(True)))
    )
    changed_count = edge_count
    while changed_count:
        # Both joins use the same lookup table, so Spark computes it once and reuses the exchange.
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        is_parent = F.col("low") == F.col("parent")
        reattached_df = join_lookup(edges_df, parents_df, ["high"], edge_count).select(
            F.when(is_parent, F.col("high")).otherwise(F.col("parent")).alias("a"),
            F.col("low").alias("b"),
            (~is_parent).alias("moved"),
        )
        compressed_df = join_lookup(
            reattached_df, parents_df.toDF("b", "above"), ["b"], edge_count
        ).withColumns(
            {
                "b": F.coalesce("above", "b"),
                "moved": F.col("moved") | F.isnotnull("above"),
            }
        )
        next_edges_df = _canonicalize_edges(compressed_df).coalesce(
            math.ceil(edge_count / _EDGES_PER_TASK)
        )
        edges_df, edge_count, changed_count = materialize_with_counts(
            next_edges_df, F.col("moved")
        )
    return edges_df.select("high", "low").toDF("node", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from ``high`` to ``low`` and deduplicate them."""
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .agg(F.bool_or("moved").alias("moved"))
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges_df`` holds distinct edges with columns ``origin``, ``target`` and ``weight``. The random
    walk teleports with probability ``1 - damping``, and always from a dangling node. Teleports are
    uniform in both cases, so scores are proportional to the solution of
    ``visits = 1 + damping * inflow``. Once every node's residual is at most ``tolerance / 2``, each
    score has a relative error of at most ``tolerance``.

    Every few steps, iteration restarts from the combination of iterates with the smallest residual.
    This needs less than half the shuffles of plain power iteration.
    """
    edges_df = checkpoint(edges_df)
    endpoints = F.explode(F.array("origin", "target")).alias("node")
    nodes_df = checkpoint(edges_df.select(endpoints).distinct())
    node_count = nodes_df.count()
    outflow_df = edges_df.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    transition_prob = damping * F.col("weight") / F.col("outflow")
    # Zero-weight self-loops carry every node and its previous values through each iteration.
    transitions_df = checkpoint(
        join_lookup(edges_df, outflow_df, ["origin"], node_count)
        .select(F.col("origin").alias("node"), "target", transition_prob.alias("share"))
        .union(nodes_df.select("node", "node", F.lit(0.0)))
    )
    iterates_df = nodes_df
    visits = F.lit(1 / (1 - damping))
    min_residual = math.inf
    while True:
        iterates_df = materialize(
            _run_power_iterations(
                transitions_df, iterates_df.select("node", visits), node_count
            )
        )
        extrapolated, residual = _extrapolate_scores(iterates_df)
        if residual <= tolerance / 2:
            return iterates_df.select(
                "node",
                (extrapolated / iterates_df.agg(F.sum(extrapolated)).first()[0]).alias(
                    "score"
                ),
            )
        # Power iteration always converges, so extrapolate only while it halves the best residual.
        visits = (
            extrapolated if residual < min_residual / 2 else F.col(_VISIT_COLUMNS[-1])
        )
        min_residual = min(residual, min_residual)


def _run_power_iterations(
    transitions_df: DataFrame, initial_df: DataFrame, node_count: int
) -> DataFrame:
    """Return each node's initial visits and its visits after each step as ``_VISIT_COLUMNS``."""
    iterates_df = initial_df.toDF("node", _VISIT_COLUMNS[0])
    for current_col, next_col in pairwise(_VISIT_COLUMNS):
        carry_forward_exprs = [
            f"max({name}) FILTER (WHERE node = target)"
            for name in iterates_df.columns[1:]
        ]
        iterates_df = (
            join_lookup(transitions_df, iterates_df, ["node"], node_count)
            .groupBy("target")
            .agg(
                *map(F.expr, [*carry_forward_exprs, f"1 + sum({current_col} * share)"])
            )
            .toDF(*iterates_df.columns, next_col)
        )
    return iterates_df


def _extrapolate_scores(iterates_df: DataFrame) -> tuple[Column, float]:
    """Return the weighted mean of iterates that minimizes the residual, and the residual norm."""
    deltas = [f"({after} - {before})" for before, after in pairwise(_VISIT_COLUMNS)]
    dot_products_sql = ", ".join(
        f"zeroifnull(sum({a} * {b}))" for a in deltas for b in deltas
    )
    gram_matrix = np.reshape(
        iterates_df.selectExpr(f"array({dot_products_sql})").first()[0],
        (len(deltas), -1),
    )
    if not gram_matrix.any():
        return F.col(_VISIT_COLUMNS[-1]), 0.0
    # The ridge term keeps the matrix non-singular and stops rounding from understating the residual.
    gram_matrix += np.eye(len(deltas)) * gram_matrix.trace() * 1e-12
    weights = np.linalg.solve(gram_matrix, np.ones(len(deltas)))
    weights /= weights.sum()
    extrapolated = sum(
        F.col(name) * weight
        for name, weight in zip(_VISIT_COLUMNS[1:], weights.tolist())
    )
    return extrapolated, math.sqrt(weights @ gram_matrix @ weights)
