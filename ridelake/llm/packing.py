"""Sequence packing for training at multiple context sizes with minimal padding.

Documents are hash-partitioned by id into pools of bounded size, which mixes the sources and makes
the result independent of the input partitioning. Each pool is tokenized and packed by one task:

1. Each document is chunked into as many full windows of the longest tier as possible. The
   remainder is routed to the shortest tier that fits it.
2. From the longest tier down, each piece starts a window. The remaining space is filled with the
   longest pieces that fit, all from shorter tiers. A piece is split only if none fits.
3. Each tier's windows are sorted by attention cost and grouped into steps with equal token counts
   to balance the load across ranks. Windows left over after a shorter tier's last full step are
   repacked into windows of the longest tier.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tokens import ID_BYTES, Encoder
from ridelake.operators.bounded import split_by_bloom_filter

POOL_BYTES = 32 * 2**20
END_OF_DOCUMENT = 0

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "rank",
)
_PIECES_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _NUMERIC_COLUMNS)}, ids binary"
)
_DOCUMENT_BYTES = 256
# Pools grow towards their size limit only once there are enough of them for parallelism.
_SMALL_POOL_BYTES, _SMALL_POOLS = 4 * 2**20, 6
_MAX_POOLS_PER_TASK = 16
_POOL_SHIFT = 32
_STEPS_PER_BATCH = 32


@dataclass(frozen=True)
class PackingLayout:
    """The context sizes (each twice the previous) and the token and rank counts per step."""

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 32_768
    ranks: int = 8

    def __post_init__(self):
        if self.tiers[0] < 1 or any(
            b != 2 * a for a, b in zip(self.tiers, self.tiers[1:])
        ):
            raise ValueError("Each tier has to be twice as long as the one before.")
        if self.step_tokens < 1 or self.step_tokens % (self.ranks * self.tiers[-1]):
            raise ValueError(
                "A step has to give every rank whole windows of the longest tier."
            )


class Piece(NamedTuple):
    """A contiguous token range of a document, which is identified by its index in the pool."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """The context size and pieces of one training sequence."""

    size: int
    pieces: list[Piece]

    @property
    def is_full(self) -> bool:
        return sum(piece.length for piece in self.pieces) == self.size

    @property
    def cost(self) -> int:
        """The attention cost: quadratic in each piece's length, with no attention across pieces."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append token id 0, and pack the result, returning one row per piece.

    The columns are ``doc_id``, the piece's ``start`` and ``length`` within ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, the sequence's ``window``, ``step_id`` and
    ``rank``, and ``ids`` as little-endian 32-bit integers. Each pool holds up to about
    ``pool_bytes`` of text and has at most one partial sequence, which is padded to the longest
    tier, and at most one incomplete step.

    A null or empty text becomes the single token id 0, and a long text spans as many windows as
    needed. Rows are deduplicated by id, keeping the lexicographically smallest text. Rows with a
    null id and all other columns are ignored. Among pieces of equal length, the one with the highest
    ``doc_id`` is placed first. Empty input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    valid_docs = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text
    )
    valid_docs, total_bytes = _deduplicate_by_id(valid_docs)
    num_pools, num_tasks = plan_pools_and_tasks(
        total_bytes,
        pool_bytes,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokens = _tokenize_pool(batches, Encoder(tokenizer_json))
        yield from _pieces(key[0].as_py(), tokens, layout)

    pooled = valid_docs.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools)).cast("int")
    )
    return (
        pooled.repartitionById(num_tasks, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )


def plan_pools_and_tasks(
    total_bytes: int, pool_bytes: int, partitions: int
) -> tuple[int, int]:
    """Return the number of pools for ``total_bytes`` and the number of tasks to process them.

    Only the task count depends on the session's shuffle ``partitions``; the packed output doesn't.
    """
    min_pools = min(math.ceil(total_bytes / _SMALL_POOL_BYTES), _SMALL_POOLS)
    num_pools = max(math.ceil(total_bytes / pool_bytes), min_pools, 1)
    return num_pools, min(
        num_pools, max(partitions, math.ceil(num_pools / _MAX_POOLS_PER_TASK))
    )


def _deduplicate_by_id(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the minimum text per id and an upper bound on the total size in bytes.

    Duplicate ids are aggregated map-side so that they can't skew a pool. Other texts aren't shuffled.
    """
    id_stats = docs.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("repeated"),
        (F.max(F.octet_length("text")).cast("long") + _DOCUMENT_BYTES).alias("bytes"),
    )
    total_bytes, has_duplicates = id_stats.agg(
        F.sum("bytes"), F.bool_or("repeated")
    ).first()
    if has_duplicates:
        duplicate_candidates, unique_docs = split_by_bloom_filter(
            docs, id_stats.filter("repeated"), ["doc_id"]
        )
        docs = unique_docs.union(
            duplicate_candidates.groupBy("doc_id").agg(F.min("text"))
        )
    return docs, total_bytes or 0


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its zero-padded ``ids`` and its pieces' ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("all")
    sequences = pieces.groupBy("sequence_id", "window", "step_id", "rank").agg(
        sorted_pieces
    )
    ids = F.reduce("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, (F.col("window") * ID_BYTES).cast("int"), F.lit(b"\0"))
    return sequences.withColumns({"lengths": F.col("all.length"), "ids": padded}).drop(
        "all"
    )


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits ``capacity``, or a prefix of the shortest if none fits."""
        idx = max(bisect_right(self.lengths, capacity) - 1, 0)
        piece = self._pieces[self.lengths[idx]].pop()
        if not self._pieces[piece.length]:
            del self.lengths[idx]
        if piece.length <= capacity:
            return piece
        self.add(Piece(piece.document, piece.start + capacity, piece.length - capacity))
        return piece._replace(length=capacity)

    def window(self, size: int, padded_size: int) -> Window:
        """Build the next window of ``size``, or of ``padded_size`` if the pieces run out."""
        pieces, remaining = [], size
        while remaining and self.lengths:
            pieces.append(self.take(remaining))
            remaining -= pieces[-1].length
        return Window(padded_size if remaining else size, pieces)


def fill_windows(doc_lengths: Sequence[int], tiers: Sequence[int]) -> Iterator[Window]:
    """Pack documents of the given lengths into windows. Only the last window may be partial."""
    max_size, pending = tiers[-1], _PendingPieces()
    for doc_index, length in enumerate(doc_lengths):
        remainder = length % max_size
        for start in range(0, length - remainder, max_size):
            yield Window(max_size, [Piece(doc_index, start, max_size)])
        if remainder:
            pending.add(Piece(doc_index, length - remainder, remainder))
    for lower_bound, size in reversed(list(zip((0, *tiers), tiers))):
        while pending.lengths and pending.lengths[-1] > lower_bound:
            yield pending.window(size, max_size)


def align_windows_to_steps(
    windows: Sequence[Window], layout: PackingLayout
) -> Iterator[Window]:
    """Repack the same tokens so that only the longest tier can have an incomplete step."""
    max_size = layout.tiers[-1]
    pending = _PendingPieces()
    to_repack = [window for window in windows if not window.is_full]
    for size in layout.tiers:
        full = [window for window in windows if window.size == size and window.is_full]
        num_retained = len(full) - (
            len(full) % (layout.step_tokens // size) if size < max_size else 0
        )
        yield from full[:num_retained]
        to_repack += full[num_retained:]
    for window in to_repack:
        for piece in window.pieces:
            pending.add(piece)
    while pending.lengths:
        yield pending.window(max_size, max_size)


def balance_steps(
    windows: Sequence[Window], layout: PackingLayout
) -> Iterator[list[tuple[int, Window]]]:
    """Group windows of equal size and similar cost into steps, assigning ranks in snake order."""
    rank_order = [*range(layout.ranks), *reversed(range(layout.ranks))]
    for size in layout.tiers:
        sorted_windows = sorted(
            (w for w in windows if w.size == size), key=lambda window: -window.cost
        )
        windows_per_step = layout.step_tokens // size
        for start in range(0, len(sorted_windows), windows_per_step):
            step = sorted_windows[start : start + windows_per_step]
            yield [
                (rank_order[i % len(rank_order)], window)
                for i, window in enumerate(step)
            ]


def _tokenize_pool(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> dict[int, bytes]:
    """Return a pool's token ids keyed by ascending ``doc_id``, without keeping text in memory."""
    tokens = []
    eod_token = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encoded = (ids + eod_token for ids in encoder.encode(batch["text"]))
        tokens += zip(batch["doc_id"].to_pylist(), encoded)
    return dict(sorted(tokens))


def _pieces(
    pool_id: int, tokens: dict[int, bytes], layout: PackingLayout
) -> Iterator[pa.RecordBatch]:
    doc_ids = list(tokens)
    doc_lengths = [len(ids) // ID_BYTES for ids in tokens.values()]
    windows = list(
        align_windows_to_steps(list(fill_windows(doc_lengths, layout.tiers)), layout)
    )
    steps = list(balance_steps(windows, layout))
    base_id = sequence_id = pool_id << _POOL_SHIFT
    for first_step in range(0, len(steps), _STEPS_PER_BATCH):
        numeric_rows, ids = [], []
        for step_id, step in enumerate(
            steps[first_step : first_step + _STEPS_PER_BATCH], base_id + first_step
        ):
            for rank, (size, pieces) in step:
                offset = 0
                for doc_index, start, length in pieces:
                    doc_id = doc_ids[doc_index]
                    placement = (sequence_id, offset, size, step_id, rank)
                    numeric_rows.append(
                        (doc_id, start, length, doc_lengths[doc_index], *placement)
                    )
                    ids.append(
                        tokens[doc_id][start * ID_BYTES : (start + length) * ID_BYTES]
                    )
                    offset += length
                sequence_id += 1
        columns = dict(zip(_NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T))
        yield pa.record_batch({**columns, "ids": pa.array(ids, pa.binary())})
