"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element of contiguous groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; oversized items go alone."""
    cumulative, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def mark_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray, with_first: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each group, including first occurrences if ``with_first``."""
    keys = pd.Series(hashes + group_ids.astype(np.uint64) * GOLDEN_RATIO_64, copy=False)
    return keys.duplicated(keep=False if with_first else "first").to_numpy()


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find ``roots`` in place; nodes map to their component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` and return the slices as a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
