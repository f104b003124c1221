"""Word n-gram (shingle) sets: fingerprints, MinHash sketches and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ridelake.llm.arrays import (
    to_binary_array,
    expand_groups,
    mix64,
    sizes_to_offsets,
    mark_duplicates,
    to_struct_array,
)
from ridelake.llm.text import TextBuffer, map_text_batches

SKETCH_SIZE = 128

_PERMUTATIONS = (mix64(np.arange(SKETCH_SIZE)) | 1).astype(np.uint32)
_SHINGLES_PER_PRODUCT = 2_048


def build_shingle_sets(
    batch: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles and the per-text offsets into them.

    Words are split on ASCII whitespace and lowercased. A text with fewer than ``shingle_size``
    words, including an empty one, produces a single shingle.
    """
    texts = TextBuffer(pc.utf8_lower(batch))
    words = texts.words
    window_starts, hashes = words.windows(shingle_size)
    is_first = ~mark_duplicates(hashes, words.rows[window_starts])
    counts = texts.tally(words.rows[window_starts[is_first]])
    short_rows = np.flatnonzero(counts == 0)
    text_indices, word_positions = expand_groups(texts.tally(words.rows)[short_rows])
    short_text_hashes = np.zeros(len(short_rows), np.uint64)
    np.add.at(
        short_text_hashes,
        text_indices,
        mix64(words.hashes[counts[words.rows] == 0] ^ mix64(word_positions)),
    )
    shingles = np.insert(
        hashes[is_first], sizes_to_offsets(counts)[short_rows], short_text_hashes
    )
    return mix64(shingles), sizes_to_offsets(np.maximum(counts, 1))


def compute_shingles(text: Column, shingle_size: int) -> Column:
    """Return each text's full set of shingle hashes, packed into a binary column."""
    return map_text_batches(
        lambda batch: to_binary_array(*build_shingle_sets(batch, shingle_size)),
        "binary",
        text,
    )


def compute_signature(text: Column, shingle_size: int) -> Column:
    """Return a struct of the shingle set's 128-bit fingerprint (``high``, ``low``) and ``sketch``.

    The sketch holds ``SKETCH_SIZE`` MinHash values, each truncated to 16 bits. The probability that
    two sketches match at a given position is the Jaccard similarity of their sets.
    """

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_size)
        starts = offsets[:-1]
        hashes32 = shingles.astype(np.uint32)
        sketches = np.empty((len(batch), SKETCH_SIZE), np.uint16)
        for i, multiplier in enumerate(_PERMUTATIONS):
            sketches[:, i] = np.minimum.reduceat(hashes32 * multiplier, starts)
        return to_struct_array(
            high=np.add.reduceat(shingles, starts).view(np.int64),
            low=np.add.reduceat(mix64(shingles), starts).view(np.int64),
            sketch=to_binary_array(
                sketches.ravel(), np.arange(len(batch) + 1) * SKETCH_SIZE
            ),
        )

    return map_text_batches(
        compute_batch_signatures,
        "struct<high: bigint, low: bigint, sketch: binary>",
        text,
    )


def count_shared_shingles(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size for every pair of left and right shingle sets.

    Multiplies the two incidence matrices block by block. Each block covers a bounded number of
    shared shingles and only the sets that contain at least one of them.
    """
    codes, unique_shingles = pd.factorize(np.concatenate([*left, *right]))
    codes = np.split(codes, [sum(map(len, left))])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(unique_shingles)) for side in codes)
    )
    code_to_column = is_shared.cumsum() - 1
    block_bounds = np.arange(
        0, code_to_column[-1] + 1 + _SHINGLES_PER_PRODUCT, _SHINGLES_PER_PRODUCT
    )

    def iter_incidence_blocks(sets: Sequence[np.ndarray], side_codes: np.ndarray):
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
            is_shared[side_codes]
        ]
        columns = code_to_column[side_codes[is_shared[side_codes]]]
        order = np.argsort(columns)
        for start, end in pairwise(np.searchsorted(columns[order], block_bounds)):
            block_rows, block_set_ids = pd.factorize(set_ids[order[start:end]])
            block_columns = columns[order[start:end]] % _SHINGLES_PER_PRODUCT
            matrix = np.zeros((len(block_set_ids), block_columns[-1] + 1), np.float32)
            matrix[block_rows, block_columns] = 1
            yield block_set_ids, matrix

    counts = np.zeros((len(left), len(right)), np.int32)
    for (rows, a), (columns, b) in zip(
        iter_incidence_blocks(left, codes[0]), iter_incidence_blocks(right, codes[1])
    ):
        counts[np.ix_(rows, columns)] += (a @ b.T).astype(np.int32)
    return counts
