"""Vectorized splitting and hashing of words and lines over batches of texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_weight,
    expand_groups,
    mix64,
    sizes_to_offsets,
    mark_duplicates,
    unpack_binary_array,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = b"#*$%&|<>"
# Exclude UTF-8 continuation bytes (0x80 to 0xBF) so that each code point is counted once.
WORD_CHARACTERS = bytes(
    b for b in (*range(0x80), *range(0xC0, 0x100)) if b not in WHITE_SPACE
)

_SLICE_BYTES = 2**20
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def batch_texts(texts: pa.Array, batch_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield batches of about ``batch_bytes`` bytes to bound task memory.

    Texts are never split, and nulls become empty strings.
    """
    texts = texts.fill_null("")
    for rows in chunk_by_weight(pc.binary_length(texts).to_numpy() + 1, batch_bytes):
        yield texts[rows].cast(pa.string())


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one ``batch_texts`` batch at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in batch_texts(texts)])

    return F.arrow_udf(apply_in_batches, return_type)(text.cast("string"))


def split_lines(text: Column) -> Column:
    """Split a text into lines; a null or empty text produces one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def join_lines_excluding(lines: Column, excluded_indices: Column) -> Column:
    """Join ``lines`` with newlines, skipping the zero-based ``excluded_indices``."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), excluded_indices
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


class TextSegments(NamedTuple):
    """Ordered words or lines, as parallel arrays of byte offset, text row index and 64-bit hash."""

    starts: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``size`` segments in a text."""
        count = max(len(self.rows) - size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for shift in range(size):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[shift : shift + count]
        window_starts = np.flatnonzero(self.rows[:count] == self.rows[size - 1 :])
        return window_starts, hashes[window_starts]

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Flag segments covered by a window of length ``size`` that repeats in the same text."""
        window_starts, hashes = self.windows(size)
        window_starts = window_starts[
            mark_duplicates(hashes, self.rows[window_starts], with_first=True)
        ]
        is_covered = np.zeros(len(self.rows), bool)
        for shift in range(size):
            is_covered[window_starts + shift] = True
        return is_covered

    def echoes(self) -> np.ndarray:
        """Flag consecutive duplicates: segments equal to the previous one in the same text."""
        is_duplicate = np.zeros(len(self.rows), bool)
        is_duplicate[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.rows[1:] == self.rows[:-1]
        )
        return is_duplicate


class TextBuffer:
    """A contiguous UTF-8 buffer of non-null texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = unpack_binary_array(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self._data = data.tobytes()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> TextSegments:
        """The words, delimited by ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(self.holds(WHITE_SPACE), prepend=True))
        return self._parts(boundaries[::2].copy(), boundaries[1::2])

    @cached_property
    def lines(self) -> TextSegments:
        """The newline-delimited lines; every text has at least one."""
        ends = np.flatnonzero(self.holds(b"\n"))
        return self._parts(np.concatenate([[0], ends + 1])[:-1], ends)

    def holds(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in ``byte_set``."""
        return np.frombuffer(
            self._data.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(self, byte_set: bytes, starts: np.ndarray | None = None) -> np.ndarray:
        """Count bytes that are in ``byte_set``, per text or between consecutive ``starts``."""
        starts = self.offsets[:-1] if starts is None else starts
        return np.add.reduceat(self.holds(byte_set), starts, dtype=np.int32).astype(
            np.int64
        )

    def tally(self, rows: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's row index in ``rows``."""
        return np.bincount(rows, minlength=len(self))

    def _parts(self, starts: np.ndarray, ends: np.ndarray) -> TextSegments:
        rows = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets))
        )
        uint64_view = np.ndarray(
            len(self._data), "<u8", self._data + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        # Most words fit in eight bytes, so additional chunks are hashed only for longer segments.
        long_segments = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_segments] - 1) // 8
        segment_ids, chunk_indices = expand_groups(extra_chunk_counts)
        chunk_starts = starts[long_segments][segment_ids] + 8 * (chunk_indices + 1)
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(ends[long_segments][segment_ids] - chunk_starts, 8)
            ]
        )
        hashes[long_segments] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_indices)),
            sizes_to_offsets(extra_chunk_counts)[:-1],
        )
        return TextSegments(starts, rows, mix64(hashes + lengths.astype(np.uint64)))
