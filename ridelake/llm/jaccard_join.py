"""Cluster near-duplicate documents by the Jaccard similarity of their word n-gram sets.

1. Deduplicate identical sets, keeping the smallest id and the document count of each.
2. Group candidate sets into neighbourhoods with the chosen-path search.
3. Count exact similarity edges between the full sets within each neighbourhood.
4. Take the connected components of those edges as the clusters.

There are no false-positive edges, each edge is counted once, and no step produces a row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.chosen_path import SearchConfig, find_candidate_edges
from ridelake.llm.exact_links import BLOCK_BYTES, compute_exact_edges
from ridelake.llm.shingles import compute_shingles, compute_signature
from ridelake.operators.bounded import join_lookup
from ridelake.operators.graphs import connected_components
from ridelake.operators.keyed import top_row_per_key
from ridelake.session import materialize, materialize_with_counts

SHINGLE_WORDS = 5

_VERSION_COLUMNS = ["doc_id", "text_hash"]
_FINGERPRINT_COLUMNS = ["high", "low"]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SearchConfig = SearchConfig(),
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and the ``text_hash`` used for each document.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates.
    ``class_id`` is the smallest id in the cluster. Exact and very close duplicates take linear
    time. Looser clusters take quadratic time, like their edge count, but are spread across tasks.

    Full texts are compared case-insensitively. Texts with fewer than ``shingle_words`` words only
    match texts with the same words, so null and empty texts are duplicates of each other. Rows that
    share an id are treated as one document, using the text with the highest hash. Rows with a null
    id and extra columns are ignored. Empty input gives empty output.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    signatures = materialize(_compute_signatures(texts, shingle_words))
    distinct_sets = materialize(
        top_row_per_key(
            signatures,
            _FINGERPRINT_COLUMNS,
            F.bitwise_not("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    members = _assign_neighbourhoods(
        distinct_sets, find_candidate_edges(distinct_sets, config)
    )
    shingle_sets = (
        texts.join(members.hint("shuffle_hash"), _VERSION_COLUMNS)
        .dropDuplicates(_VERSION_COLUMNS)
        .withColumn("shingles", compute_shingles(F.col("text"), shingle_words))
        .drop("text", "text_hash")
    )
    edges = materialize(
        compute_exact_edges(shingle_sets, config.threshold, block_bytes)
    )
    roots = connected_components(edges.select("doc_id", "root").toDF("a", "b"))
    edge_counts = edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
    assignments, num_assignments = materialize_with_counts(
        distinct_sets.join(edge_counts, "doc_id", "left")
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .select(
            *_FINGERPRINT_COLUMNS,
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    fingerprints = signatures.select(*_VERSION_COLUMNS, *_FINGERPRINT_COLUMNS)
    return join_lookup(
        fingerprints, assignments, _FINGERPRINT_COLUMNS, num_assignments
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per ``cluster_near_duplicates`` cluster."""
    representatives = cluster_near_duplicates(docs, config).filter(
        F.col("doc_id") == F.col("class_id")
    )
    keyed = docs.select(
        F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    matched = keyed.join(
        representatives.hint("shuffle_hash"), _VERSION_COLUMNS, "left_semi"
    )
    return matched.dropDuplicates(_VERSION_COLUMNS).select("doc.*")


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    signatures = texts.select(
        *_VERSION_COLUMNS,
        compute_signature(F.col("text"), shingle_words).alias("signature"),
    )
    return top_row_per_key(
        signatures.select(*_VERSION_COLUMNS, "signature.*"),
        ["doc_id"],
        F.col("text_hash"),
    )


def _assign_neighbourhoods(sets: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """Return the sets with a candidate edge, labelled with the smallest id in their component."""
    non_roots = connected_components(candidate_edges).toDF("doc_id", "neighbourhood")
    members = non_roots.union(
        non_roots.select("neighbourhood", "neighbourhood").distinct()
    )
    return sets.select(*_VERSION_COLUMNS, "copies").join(members, "doc_id")
