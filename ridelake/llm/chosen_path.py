"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples sketch positions and splits into one
child bucket per token at those positions. It samples ``1 / threshold`` positions on average, so a
pair at the threshold is expected to share one bucket at any depth, while less similar pairs quickly
separate. Small buckets are searched by brute force. The target recall determines the number of
runs, and all runs are processed together as (``path``, ``doc_id``) rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    chunk_by_weight,
    expand_groups,
    mix64,
    union_components,
    unpack_binary_array,
)
from ridelake.llm.shingles import SKETCH_SIZE
from ridelake.operators.bounded import join_lookup
from ridelake.operators.keyed import union_all
from ridelake.session import materialize, materialize_with_counts

_LEVELS_PER_PASS, _PASSES = 4, 3
_MAX_RUNS = 1_000
_ROWS_PER_STEP = 2**15


@dataclass(frozen=True)
class SearchConfig:
    """Settings to find pairs at or above ``threshold`` with a probability of at least ``recall``.

    Buckets with at most ``bucket_size`` sets are searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 128

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("Expected 0.5 <= threshold <= 1 and 0 < recall < 1.")

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch positions for a candidate pair.

        This cutoff uses up to 1% of the false negative budget.
        """
        return int(
            np.searchsorted(self._agreement_odds().cumsum(), (1 - self.recall) / 100)
        )

    def runs(self) -> int:
        """Return the fewest runs that meet the target recall, even for pairs at maximum depth.

        The buckets that a pair shares form a branching process. Its extinction probability is
        computed level by level from the fraction of matching sketch positions.
        """
        match_fractions = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        extinction_prob = np.zeros_like(match_fractions)
        for _ in range(_LEVELS_PER_PASS * _PASSES):
            miss_prob = 1 - match_fractions * (1 - extinction_prob)
            extinction_prob = miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        extinction_prob[: self.least_agreement()] = 1
        for run_count in range(1, _MAX_RUNS):
            if self._agreement_odds() @ extinction_prob**run_count <= 1 - self.recall:
                return run_count
        raise ValueError(f"A recall of {self.recall} needs over {_MAX_RUNS:,} runs.")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the matching position count for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_candidate_edges(sketches: DataFrame, config: SearchConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all candidate pairs in ``sketches``.

    The input needs ``doc_id`` and ``sketch`` columns. Each bucket emits at most one edge per member
    rather than one per pair. If a bucket is still oversized at maximum depth, its members match at
    every sampled position and are all treated as candidates.
    """
    sketches = sketches.select("doc_id", "sketch")
    frontier = sketches.withColumn(
        "paths", F.sequence(F.lit(1).cast("long"), F.lit(config.runs()))
    )
    expand_paths = partial(_expand_paths, config.threshold)
    small_buckets = []
    edges = []
    for _ in range(_PASSES):
        members = materialize(
            frontier.mapInArrow(expand_paths, "path long, doc_id long")
        )
        oversized_buckets, oversized_count = materialize_with_counts(
            members.groupBy("path")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("hub"))
            .filter(F.col("size") > config.bucket_size)
        )
        tagged_members = join_lookup(
            members, oversized_buckets, ["path"], oversized_count
        )
        small_buckets.append(
            tagged_members.filter(F.isnull("hub")).select("path", "doc_id")
        )
        if not oversized_count:
            break
        oversized_members = tagged_members.filter(F.isnotnull("hub"))
        paths = oversized_members.groupBy("doc_id").agg(
            F.collect_list("path").alias("paths")
        )
        frontier = sketches.join(paths, "doc_id")
    else:
        edges.append(oversized_members.select("doc_id", "hub").toDF("a", "b"))
    buckets = (
        union_all(small_buckets)
        .withColumn("size", F.count("*").over(Window.partitionBy("path")))
        .filter(F.col("size") > 1)
        .join(sketches, "doc_id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    )
    compare_members = partial(_compare_bucket_members, config.least_agreement())
    return union_all(
        [
            *edges,
            buckets.select("members").mapInArrow(compare_members, "a long, b long"),
        ]
    )


def _decode_sketches(column: pa.Array) -> np.ndarray:
    return unpack_binary_array(column)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)


def _expand_paths(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each set's ``paths`` by ``_LEVELS_PER_PASS`` levels and yield its bucket assignments.

    Sampling is seeded by the bucket's path, so members pick the same positions without a shuffle.
    """
    for batch in batches:
        path_counts = batch["paths"].value_lengths().to_numpy()
        for chunk in chunk_by_weight(path_counts, _ROWS_PER_STEP):
            sketches = _decode_sketches(batch["sketch"][chunk])
            row_indices = expand_groups(path_counts[chunk])[0]
            paths = mix64(batch["paths"][chunk].flatten().to_numpy())
            for _ in range(_LEVELS_PER_PASS):
                parent, branch = expand_groups(
                    (1 / threshold + paths / 2**64).astype(np.int64)
                )
                row_indices = row_indices[parent]
                branch_hashes = mix64(paths[parent] + branch.astype(np.uint64))
                paths = mix64(
                    branch_hashes + sketches[row_indices, branch_hashes % SKETCH_SIZE]
                )
            doc_ids = batch["doc_id"][chunk].take(row_indices)
            yield pa.record_batch({"path": paths.view(np.int64), "doc_id": doc_ids})


def _compare_bucket_members(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting bucket members whose sketches match at ``least`` or more positions.

    Pairs that are already in the same connected component are skipped.
    """
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in chunk_by_weight(sizes, _ROWS_PER_STEP):
            doc_ids, sketches = batch["members"][chunk].flatten().flatten()
            doc_ids, nodes = np.unique(doc_ids, return_inverse=True)
            sketches = _decode_sketches(sketches)
            roots = np.arange(len(doc_ids))
            rank = expand_groups(sizes[chunk])[1]
            for offset in range(1, sizes[chunk].max()):
                idx = np.flatnonzero(rank >= offset)
                idx = idx[roots[nodes[idx]] != roots[nodes[idx - offset]]]
                idx = idx[
                    (sketches[idx] == sketches[idx - offset]).sum(axis=1) >= least
                ]
                union_components(roots, nodes[idx], nodes[idx - offset])
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": doc_ids[is_non_root], "b": doc_ids[roots[is_non_root]]}
            )
