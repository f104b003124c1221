"""Deterministic fold assignment and sampling of training data."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridelake.operators.bounded import collect_at_most
from ridelake.session import materialize


class SampleBound(NamedTuple):
    """Limits on a collected training sample: texts per label, bytes per label and label count."""

    texts: int = 1_000
    text_bytes: int = 2**20
    labels: int = 256


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false if null."""
    return F.equal_null(F.crc32(doc_id.cast("string")) % num_folds, F.lit(fold))


def sample_labelled_texts(examples: DataFrame, limits: SampleBound) -> list[tuple]:
    """Collect a stratified sample of distinct ``(label, text)`` pairs, independent of partitioning.

    For each label, untruncated texts that fit within ``limits`` are selected in hash order, with a
    minimum of one. This gives rare labels the same weight as common ones. Rows with a null or an
    empty text are skipped, and exceeding the label limit raises an error. Only hashes and the
    selected texts are shuffled.
    """
    valid_df = examples.filter(F.isnotnull("label") & (F.col("text") != ""))
    hashed_df = valid_df.select("label", "text", F.xxhash64("text").alias("hash"))
    sizes_df = hashed_df.select("label", "hash", F.octet_length("text").alias("bytes"))
    keys = []
    text_counts = Counter()
    byte_counts = Counter()
    candidates = _collect_lowest_hashes(materialize(sizes_df.distinct()), limits)
    for label, text_hash, size in sorted(
        candidates, key=lambda r: (r.bytes > limits.text_bytes, r.hash)
    ):
        within_limits = (
            text_counts[label] < limits.texts
            and byte_counts[label] + size <= limits.text_bytes
        )
        if within_limits or not text_counts[label]:
            keys.append((label, text_hash))
            text_counts[label] += 1
            byte_counts[label] += size
    keys_df = examples.sparkSession.createDataFrame(keys, sizes_df.drop("bytes").schema)
    sample = (
        hashed_df.join(F.broadcast(keys_df), ["label", "hash"], "left_semi")
        .distinct()
        .collect()
    )
    return [
        (row.label, row.text)
        for row in sorted(sample, key=lambda row: (row.hash, row.label))
    ]


def _collect_lowest_hashes(sizes_df: DataFrame, limits: SampleBound) -> list[Row]:
    """Collect the lowest-hash rows of each label, with a safety margin above the text limit.

    Filtering on a hash threshold avoids a per-label sort.
    """
    label_counts = collect_at_most(
        sizes_df.groupBy("label").count(), limits.labels, "labels"
    )
    if not label_counts:
        return []
    expected_rows = 2 * limits.texts + 30
    labels, fractions = zip(
        *((label, expected_rows / count) for label, count in label_counts)
    )
    fraction = F.map_from_arrays(F.lit(list(labels)), F.lit(list(fractions)))[
        F.col("label")
    ]
    candidates_df = sizes_df.filter(F.col("hash") / 2.0**64 + 0.5 <= fraction)
    return collect_at_most(
        candidates_df, 3 * expected_rows * len(label_counts), "sampled texts"
    )
