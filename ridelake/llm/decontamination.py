"""Benchmark decontamination that tolerates word substitutions, insertions and deletions.

An item with a budget of k edits is split into k + 1 seeds. By the pigeonhole principle, any match
within the budget contains at least one seed exactly. Tasks look up every word n-gram in the seed
index and verify the window around each hit with the bit-parallel edit distance of Myers (1999).
Edits are counted in words. Case and punctuation are ignored. Documents are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    to_binary_array,
    chunk_by_weight,
    expand_groups,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    unpack_binary_array,
)
from ridelake.llm.text import TextSegments, TextBuffer, map_text_batches
from ridelake.operators.bounded import split_by_bloom_filter
from ridelake.operators.keyed import union_all
from ridelake.session import materialize

Bits = TypeVar("Bits", int, np.ndarray)

SHARD_BYTES = 8 * 2**20

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, whole: boolean, n_words: bigint, distance: bigint>>"
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MACHINE_WORD_BITS = 64
_CACHED_BITS = 2**28
_WORDS_PER_CHECK = 2**19


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that determine whether a match counts as a leak.

    Each item is matched in full, with a budget of ``error_rate`` edits per word, rounded down. Its
    overlapping passages of ``passage_words`` words are matched the same way to catch truncated
    items: by default, any 13 consecutive words. Items shorter than ``min_words`` are ignored.
    """

    error_rate: float = 0.2
    passage_words: int = 16
    min_words: int = 5

    def __post_init__(self):
        if (
            not 0 <= self.error_rate < 1
            or not 1 <= self.min_words <= self.passage_words
        ):
            raise ValueError(
                "Expected 0 <= error_rate < 1 and 1 <= min_words <= passage_words."
            )

    def budget(self, words: np.ndarray | int) -> np.ndarray:
        """Return the edit budget for a word count, capped to leave ``min_words`` words unedited."""
        max_edits = np.floor(words * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, words - self.min_words)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column of the ``benchmark`` items (``item_id``, ``text``) in each ``text``.

    Each leak holds the ``item_id``, whether the ``whole`` item or only a passage matched, that
    pattern's length ``n_words``, and its minimum edit ``distance``. Leaks are sorted with
    whole-item matches first, then by distance, then by id.

    Each task holds about ``shard_bytes`` of the benchmark. Larger benchmarks are searched shard by
    shard, materializing only potentially contaminated documents in between. Every row, including
    duplicates and rows without an id, is checked independently on its full text and keeps its other
    columns. Null or empty texts have no leaks, and empty input gives empty output. Items with a
    null id or text are ignored. Each item id is reported once, with the best match among its texts.
    """
    leaks = F.col("leaks")

    def is_first_for_item(leak: Column, index: Column) -> Column:
        return ~F.equal_null(leak.item_id, F.get(leaks, index - 1).item_id)

    sorted_by_item = _sort_leaks(
        leaks, lambda x: (x.item_id, ~x.whole, x.distance, -x.n_words)
    )
    best_leaks = _sort_leaks(
        F.filter(leaks, is_first_for_item), lambda x: (~x.whole, x.distance)
    )
    annotated = _search_shards(docs, benchmark, tolerance, shard_bytes)
    return annotated.withColumn("leaks", sorted_by_item).withColumn("leaks", best_leaks)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``with_leaks`` finds no leaks."""
    wrapped = docs.select(F.struct("*").alias("doc"), "text")
    annotated = _search_shards(wrapped, benchmark, tolerance, shard_bytes)
    return annotated.where(F.size("leaks") == 0).select("doc.*")


def shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the distinct items into shards of about ``shard_bytes``, even when ids are skewed."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    items = items.dropna().distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    return [items.where(shard_id == i) for i in range(num_shards)]


def _search_shards(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, shard_bytes: int
) -> DataFrame:
    """Add an unsorted ``leaks`` column with the matches from every benchmark shard."""

    def find_leaks(shard: DataFrame) -> Column:
        return map_text_batches(
            ItemIndex(shard.toArrow(), tolerance).search, _LEAKS_SCHEMA, F.col("text")
        )

    def append_leaks(df: DataFrame, shard: DataFrame) -> DataFrame:
        return df.withColumn("leaks", F.concat("leaks", find_leaks(shard)))

    *earlier_shards, last_shard = shard_benchmark(benchmark, shard_bytes)
    annotated = docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    if earlier_shards:
        texts = docs.select("text")
        contaminated = union_all(
            materialize(texts.where(F.size(find_leaks(s)) > 0)) for s in earlier_shards
        )
        candidates, clean = split_by_bloom_filter(annotated, contaminated, ["text"])
        for shard in earlier_shards:
            candidates = materialize(append_leaks(candidates, shard))
        annotated = clean.union(candidates)
    return append_leaks(annotated, last_shard)


def _sort_leaks(leaks: Column, rank: Callable[[Column], tuple[Column, ...]]) -> Column:
    """Sort leaks by ascending ``rank``, breaking ties on their struct fields."""
    ranked = F.transform(leaks, lambda leak: F.struct(*rank(leak), leak.alias("leak")))
    return F.sort_array(ranked)["leak"]


class ItemIndex:
    """Inverted index from seed hashes to patterns (whole benchmark items and their passages)."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = normalize_words(items["text"].combine_chunks().cast(pa.string()))
        word_counts = np.bincount(words.rows, minlength=len(items))
        item_idx, pattern_starts, self._lengths = _build_patterns(
            word_counts, tolerance
        )
        self._words = words.hashes
        self._firsts = sizes_to_offsets(word_counts)[item_idx] + pattern_starts
        self._item_ids = items["item_id"].to_numpy()[item_idx]
        self._whole = self._lengths == word_counts[item_idx]
        self._budgets = tolerance.budget(self._lengths)

        pattern_idx, rank = expand_groups(self._budgets + 1)
        length = self._lengths[pattern_idx]
        num_seeds = self._budgets[pattern_idx] + 1
        starts = rank * length // num_seeds
        ends = (rank + 1) * length // num_seeds
        self._pieces = {}
        for size in np.unique(ends - starts).tolist():
            seeds = np.flatnonzero(ends - starts == size)
            ngram_starts, hashes = words.windows(size)
            hashes = hashes[
                np.searchsorted(
                    ngram_starts, self._firsts[pattern_idx[seeds]] + starts[seeds]
                )
            ]
            seeds = seeds[np.argsort(hashes)]
            keys, counts = np.unique(hashes, return_counts=True)
            self._pieces[size] = (
                pd.Index(keys),
                sizes_to_offsets(counts),
                pattern_idx[seeds],
                starts[seeds],
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's leaks, keeping the best match per item."""
        words = normalize_words(texts)
        best_matches = np.empty((3, 0), np.int64)
        for hits in self._hits(words):
            best_matches = self._best_per_item(
                np.hstack([best_matches, *self._verified(words, *hits)])
            )
        rows, patterns, distances = best_matches
        leaks = to_struct_array(
            item_id=self._item_ids[patterns],
            whole=self._whole[patterns],
            n_words=self._lengths[patterns],
            distance=distances,
        )
        return to_list_array(leaks, rows, len(texts))

    def _hits(self, words: TextSegments) -> Iterator[np.ndarray]:
        """Yield bounded chunks of exact seed hits as (row, pattern, implied pattern start)."""
        for size, (keys, offsets, patterns, seed_starts) in self._pieces.items():
            ngram_starts, hashes = words.windows(size)
            key_idx = keys.get_indexer(hashes)
            ngram_starts = ngram_starts[key_idx >= 0]
            key_idx = key_idx[key_idx >= 0]
            counts = offsets[key_idx + 1] - offsets[key_idx]
            for chunk in chunk_by_weight(counts, _WORDS_PER_CHECK):
                hit_idx, rank = expand_groups(counts[chunk])
                positions = ngram_starts[chunk][hit_idx]
                seeds = offsets[key_idx[chunk]][hit_idx] + rank
                yield np.stack(
                    [
                        words.rows[positions],
                        patterns[seeds],
                        positions - seed_starts[seeds],
                    ]
                )

    def _verified(
        self,
        words: TextSegments,
        rows: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield (row, pattern, distance) for hits whose window matches within the edit budget.

        A match produces one hit per intact seed. To avoid repeated work, hits that start in the
        same band of budget + 1 positions are verified once, in a window that covers them all.
        """
        bands = starts - starts % (self._budgets[patterns] + 1)
        hits = pd.DataFrame({"row": rows, "pattern": patterns, "band": bands})
        rows, patterns, bands = hits.drop_duplicates().to_numpy().T
        lengths = self._lengths[patterns]
        budgets = self._budgets[patterns]
        length_buckets = np.ceil(np.log2(lengths))
        for bucket in np.unique(length_buckets):
            bucket_hits = np.flatnonzero(length_buckets == bucket)
            width = (lengths + 3 * budgets)[bucket_hits].max()
            for chunk in chunk_by_weight(
                np.full(len(bucket_hits), width), _WORDS_PER_CHECK
            ):
                batch = bucket_hits[chunk]
                window_idx = np.arange(width)[:, None] + (bands - budgets)[batch]
                clipped = window_idx.clip(0, len(words.rows) - 1)
                windows = words.hashes[clipped] * (
                    (clipped == window_idx) & (words.rows[clipped] == rows[batch])
                )
                pattern_positions = (
                    np.arange(lengths[batch].max())[:, None]
                    + self._firsts[patterns[batch]]
                )
                pattern_words = self._words.take(pattern_positions, mode="clip")
                distances = myers_distances(pattern_words, lengths[batch], windows)
                yield np.stack([rows[batch], patterns[batch], distances])[
                    :, distances <= budgets[batch]
                ]

    def _best_per_item(self, matches: np.ndarray) -> np.ndarray:
        rows, patterns, distances = matches
        item_ids = self._item_ids[patterns]
        sort_keys = (-self._lengths[patterns], distances, ~self._whole[patterns])
        order = np.lexsort((*sort_keys, item_ids, rows))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(rows[order]) != 0) | (np.diff(item_ids[order]) != 0)
        return matches[:, order[is_first]]


def normalize_words(texts: pa.Array) -> TextSegments:
    """Split texts into lowercase words, treating punctuation as whitespace."""
    data, offsets = unpack_binary_array(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return TextBuffer(to_binary_array(normalized, offsets).view(pa.string())).words


def _build_patterns(word_counts: np.ndarray, tolerance: MatchTolerance) -> np.ndarray:
    """Return each pattern's item index, start offset and length, given the items' word counts."""
    eligible = np.flatnonzero(word_counts >= tolerance.min_words)
    length = tolerance.passage_words
    # This stride ensures that any span of (length - budget) words lies within a single passage.
    stride = tolerance.budget(length) + 1
    max_start = word_counts - length
    item_idx, rank = expand_groups(
        np.where(max_start > 0, (max_start + stride - 1) // stride + 1, 0)
    )
    passages = [
        item_idx,
        np.minimum(rank * stride, max_start[item_idx]),
        np.full_like(item_idx, length),
    ]
    return np.hstack(
        [[eligible, np.zeros_like(eligible), word_counts[eligible]], passages]
    )


def myers_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return, per column, the minimum edit distance between the pattern and any span of the text.

    Patterns that fit in a machine word are vectorized. Longer ones are processed one at a time
    with arbitrary-precision integers.
    """
    if len(patterns) > _MACHINE_WORD_BITS:
        deltas = np.empty(texts.shape, np.int64)
        for column, length in enumerate(lengths.tolist()):
            masks = _wide_match_masks(patterns[:length, column], texts[:, column])
            deltas[:, column] = list(_edit_distance_deltas(masks, 1 << (length - 1)))
    else:
        masks = np.zeros(texts.shape, np.uint64)
        for bit, symbols in enumerate(patterns):
            masks |= (texts == symbols).astype(np.uint64) << bit
        deltas = np.array(
            list(_edit_distance_deltas(masks, 1 << (lengths - 1).astype(np.uint64)))
        )
    return lengths + deltas.cumsum(axis=0).min(axis=0, initial=0)


def _wide_match_masks(pattern: np.ndarray, text: np.ndarray) -> Iterator[int]:
    """Return, for each word of the text, a bitmask of its positions in the pattern."""
    positions = defaultdict(list)
    for position, word in enumerate(pattern.tolist()):
        positions[word].append(position)

    @lru_cache(_CACHED_BITS // len(pattern))
    def get_match_mask(word: int) -> int:
        return sum(1 << position for position in positions.get(word, ()))

    return map(get_match_mask, text.tolist())


def _edit_distance_deltas(
    match_masks: Iterable[Bits], last_row_bit: Bits
) -> Iterator[Bits]:
    """Yield the change in the last row of the edit distance matrix for each word of the text.

    Names follow Myers (1999): ``pv`` and ``mv`` mark the rows whose vertical delta is +1 and -1,
    and ``ph`` and ``mh`` do the same for horizontal deltas.
    """
    row_mask = last_row_bit | (last_row_bit - 1)
    pv, mv = row_mask, 0
    for eq in match_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph, mh = mv | (row_mask ^ (xh | pv)), pv & xh
        yield 1 * ((ph & last_row_bit) != 0) - ((mh & last_row_bit) != 0)
        ph, mh = ph << 1, mh << 1
        pv = (mh | (row_mask ^ (xv | ph))) & row_mask
        mv = ph & xv
