"""Brute-force reference implementations for computations that can't be expressed in SQL."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def exact_page_rank(
    weights: Mapping[tuple[int, int], int], damping=0.85
) -> dict[int, float]:
    """Compute the random walk's stationary distribution from a high power of its transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = damping * transitions / transitions.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 1024)[0]))


def is_quantile(estimate, values: list, quantile: float, tolerance=0.005) -> bool:
    """Check that ``estimate`` is in ``values`` and ranks within ``tolerance`` of ``quantile``."""
    below = sum(value < estimate for value in values)
    at_or_below = below + values.count(estimate)
    size = len(values)
    within_tolerance = (
        at_or_below >= (quantile - tolerance) * size
        and below <= (quantile + tolerance) * size
    )
    return estimate in values and within_tolerance
