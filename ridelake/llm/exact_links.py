"""Count exact similarity edges within neighbourhoods of sets, without producing a row per pair.

Each neighbourhood is split into blocks of bounded size. A task compares a pair of blocks (a tile)
and returns a count and at most one edge per set. For multi-block neighbourhoods, a centre is
computed first: the shingles found in most sets of one block. This avoids most of the work on large
groups of duplicates:

- Each set is shuffled as its symmetric difference from the centre, which preserves the symmetric
  difference between any two sets.
- Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of
  the centre (the core) are all similar to each other and need no pairwise comparison. The
  remaining sets form the fringe.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import union_components
from ridelake.llm.shingles import count_shared_shingles
from ridelake.operators.bounded import join_lookup
from ridelake.operators.keyed import union_all
from ridelake.session import materialize, materialize_with_counts

BLOCK_BYTES = 4 * 2**20

# Per-set overhead on top of its shingles, which also caps the number of sets in a block.
_SET_BYTES = 4_096
# Blocks only grow towards the size limit once there are enough for a few hundred tasks.
_SMALL_BLOCK_SETS, _SMALL_BLOCKS = 100, 32
_SHINGLE_BYTES = 8
_SET_COLUMNS = ["neighbourhood", "doc_id", "copies", "size", "shingles"]


def compute_exact_edges(
    sets: DataFrame, threshold: float, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return rows of ``doc_id``, a partial edge count ``links``, and a ``root`` it is connected to.

    ``sets`` must have ``neighbourhood`` (the id of one of its members), ``doc_id``, ``copies``
    (the number of documents the set represents) and ``shingles``.
    """
    sets = materialize(sets.withColumn("size", _shingle_count()))
    block_counts, num_large = materialize_with_counts(
        sets.groupBy("neighbourhood")
        .agg(_block_count(F.col("size"), block_bytes).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    with_counts = join_lookup(sets, block_counts, ["neighbourhood"], num_large)
    single_block_cols = {"block": F.lit(0), "partner": F.lit(0)}
    tiles = [
        with_counts.filter(F.isnull("blocks"))
        .select(*_SET_COLUMNS)
        .withColumns(single_block_cols)
    ]
    core_edges = []
    if num_large:
        centred = materialize(
            _centre_sets(with_counts.filter(F.isnotnull("blocks")), threshold)
        )
        with_layout = join_lookup(
            centred,
            _plan_block_layouts(centred, block_bytes),
            ["neighbourhood"],
            num_large,
        )
        tiles.append(_replicate_to_tiles(with_layout))
        core_edge_count = (F.col("core_copies") - F.col("copies")).alias("links")
        core_edges.append(
            with_layout.filter("in_core").select("doc_id", core_edge_count, "root")
        )
    return union_all([_compare_tiles(union_all(tiles), threshold), *core_edges])


def _shingle_count() -> Column:
    return (F.octet_length("shingles") / _SHINGLE_BYTES).cast("long")


def _block_count(set_size: Column, block_bytes: int) -> Column:
    """Return the number of blocks needed for sets of the given sizes, ignoring nulls."""
    num_sets = F.count(set_size)
    total_bytes = F.sum(set_size * _SHINGLE_BYTES + _SET_BYTES)
    min_parallel_blocks = F.least(
        F.ceil(num_sets / _SMALL_BLOCK_SETS), F.lit(_SMALL_BLOCKS)
    )
    return F.least(
        num_sets, F.greatest(F.ceil(total_bytes / block_bytes), min_parallel_blocks)
    )


def _assign_block(num_blocks: Column) -> Column:
    """Hash each set to a block.

    Block 0 is never empty, as it receives the member whose id is the neighbourhood id.
    """
    return F.pmod(
        F.xxhash64("doc_id").bitwiseXOR(F.xxhash64("neighbourhood")), num_blocks
    )


def _decode_shingles(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in column]


def _centre_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Replace ``shingles`` with their symmetric difference from the centre and add ``in_core``."""

    def compute_centre(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique_counts(
            np.concatenate(_decode_shingles(block["shingles"]))
        )
        centre = shingles[2 * counts > len(block)].tobytes()
        return block.select(["neighbourhood", "blocks"])[:1].append_column(
            "centre", [[centre]]
        )

    def diff_from_centres(shingles: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(_decode_shingles(shingles), _decode_shingles(centres))
        return pa.array(
            [np.setxor1d(*pair, assume_unique=True).tobytes() for pair in pairs]
        )

    blocked = sets.withColumn("block", _assign_block(F.col("blocks")))
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    centres = (
        blocked.filter(F.col("block") == 0)
        .groupBy("neighbourhood")
        .applyInArrow(compute_centre, "neighbourhood long, blocks long, centre binary")
        .select("neighbourhood", block_ids, "centre")
    )
    diff_size = F.col("apart")
    union_size = (
        F.col("size") + F.octet_length("centre") / _SHINGLE_BYTES + diff_size
    ) / 2
    return (
        blocked.join(centres, ["neighbourhood", "block"])
        .withColumn(
            "shingles", F.arrow_udf(diff_from_centres, "binary")("shingles", "centre")
        )
        .withColumn("apart", _shingle_count())
        .select(
            *_SET_COLUMNS,
            diff_size,
            (diff_size / union_size < (1 - threshold) / 2 - 1e-9).alias("in_core"),
        )
    )


def _plan_block_layouts(centred: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each neighbourhood's fringe and core block counts, core document count and root."""
    in_core = F.col("in_core")
    diff_size = F.col("apart")
    return centred.groupBy("neighbourhood").agg(
        _block_count(F.when(~in_core, diff_size), block_bytes).alias("fringe_blocks"),
        _block_count(F.when(in_core, diff_size), block_bytes).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("doc_id"))).alias("root"),
    )


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each set once per block it is compared with. Fringe blocks are numbered first."""
    in_core = F.col("in_core")
    fringe_blocks = F.col("fringe_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(in_core, fringe_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(fringe_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(in_core, fringe_blocks).otherwise(fringe_blocks + core_blocks) - 1,
    )
    return sets.filter(fringe_blocks > 0).select(
        *_SET_COLUMNS, block.alias("block"), F.explode(partners).alias("partner")
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _links_between_blocks(tile, threshold)

    first = F.least("block", "partner")
    second = F.greatest("block", "partner")
    # Assign a neighbourhood's tiles to consecutive partitions to avoid skew from hash collisions.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_id = F.hash("neighbourhood") + F.shiftright(second * (second + 1), 1) + first
    tile_keys = {
        "task": F.pmod(tile_id, F.lit(num_partitions)).cast("int"),
        "first": first,
        "second": second,
    }
    return (
        tiles.withColumns(tile_keys)
        .repartitionById(num_partitions, "task")
        .groupBy("neighbourhood", *tile_keys)
        .applyInArrow(compare, "doc_id long, links long, root long")
    )


def _links_between_blocks(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched set's similar-document count and smallest connected id in this tile."""
    tile = tile.sort_by("doc_id")
    column_names = ("doc_id", "copies", "size", "block")
    doc_ids, copies, sizes, block = (tile[name].to_numpy() for name in column_names)
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("first", "second")
    )
    edge_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(left) and len(right):
        sets = _decode_shingles(tile["shingles"])
        encoded_sizes = np.array([len(shingles) for shingles in sets])
        overlaps = count_shared_shingles(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        diff_sizes = encoded_sizes[left, None] + encoded_sizes[right] - 2 * overlaps
        size_sums = sizes[left, None] + sizes[right]
        is_similar = (size_sums - diff_sizes) / (size_sums + diff_sizes) >= threshold
        is_similar = np.triu(is_similar, 1) if left[0] == right[0] else is_similar
        edge_counts[left] += is_similar @ copies[right]
        edge_counts[right] += copies[left] @ is_similar
        rows, columns = np.nonzero(is_similar)
        union_components(roots, left[rows], right[columns])
    return pa.table(
        {"doc_id": doc_ids, "links": edge_counts, "root": doc_ids[roots]}
    ).filter(edge_counts > 0)
