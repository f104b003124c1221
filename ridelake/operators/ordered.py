"""Skew-resistant window aggregates that can spread one key across multiple tasks.

A standard window sorts all rows of a key in a single task, which fails on hot keys (such as one
customer with a third of the changes) or when there is no partition key. These operators
range-partition rows by (key, order) into evenly sized blocks and run the window within each block.
A key can span blocks only at their boundaries, so two summary rows per block are enough to combine
the partial results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from enum import Enum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.bounded import join_lookup
from ridelake.session import checkpoint, materialize_with_counts, task_count

_BLOCK, _PLACE = "_block", "_place"
# monotonically_increasing_id() stores the 0-based row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_BLOCK_ROWS = 4_000_000
_SAMPLED_PER_BLOCK, _MOST_SAMPLED = 100, 1_000_000


class WindowFrame(Enum):
    """Window frame bounds within a key, relative to the current row."""

    EARLIER = (Window.unboundedPreceding, -1)
    LATER = (1, Window.unboundedFollowing)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowAggregate(NamedTuple):
    """A window aggregate whose partial results can be merged."""

    value: Column
    over: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def window_max(
    value: Column, frame: WindowFrame = WindowFrame.EARLIER
) -> WindowAggregate:
    """Build a max aggregate that yields null if the frame has no values."""
    return WindowAggregate(value, frame, F.max, F.greatest)


def window_min(
    value: Column, frame: WindowFrame = WindowFrame.EARLIER
) -> WindowAggregate:
    """Build a min aggregate that yields null if the frame has no values."""
    return WindowAggregate(value, frame, F.min, F.least)


def window_sum(
    value: Column, frame: WindowFrame = WindowFrame.EARLIER
) -> WindowAggregate:
    """Build a sum aggregate that yields 0 if the frame has no values."""
    return WindowAggregate(
        value, frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over a window partitioned by ``keys``.

    ``order_by`` sorts ascending with nulls first and must be unique within a key. ``keys`` may be
    empty, and key comparison is null-safe. The input is eagerly materialized, then shuffled once.
    """
    materialized_df, row_count = materialize_with_counts(rows)
    block_count = max(
        task_count(materialized_df), math.ceil(row_count / _BLOCK_ROWS), 1
    )
    keyed_df = materialized_df.withColumn("_key", F.struct(*keys))
    blocks_df = _assign_range_blocks(keyed_df, order_by, block_count, row_count)
    in_block_aggs = F.struct(
        *(
            _aggregate_over_window(agg, [*keys, _BLOCK], order_by).alias(name)
            for name, agg in aggs.items()
        )
    )
    partials_df = blocks_df.repartitionById(block_count, _BLOCK).withColumn(
        "_inside", in_block_aggs
    )
    if block_count > 1:
        cross_block_df = F.broadcast(
            _aggregate_across_blocks(blocks_df.filter("_at_edge"), aggs)
        )
        partials_df = partials_df.join(cross_block_df, ["_key", _BLOCK], "left")
    else:
        partials_df = partials_df.withColumn(
            "_outside", F.lit(None).cast(partials_df.schema["_inside"].dataType)
        )
    result_columns = (
        agg.combine(F.col("_inside")[name], F.col("_outside")[name]).alias(name)
        for name, agg in aggs.items()
    )
    return partials_df.select(*rows.columns, *result_columns)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a lagged struct of ``order_by`` and ``columns``; null on a key's first row."""
    return with_window_aggregates(
        rows, keys, order_by, previous=window_max(F.struct(*order_by, *columns))
    )


def with_row_numbers(
    rows: DataFrame, key: str, key_count: int, output_col: str
) -> DataFrame:
    """Add 0-based row numbers per ``key`` in the existing row order, without repartitioning.

    ``key`` must be non-null with at most ``key_count`` distinct values. Rows are numbered within
    each partition, then offset by the key's row count in the preceding partitions.
    """
    blocks_df = _checkpoint_blocks(
        rows.withColumn(output_col, F.monotonically_increasing_id()), [key, output_col]
    )
    preceding_count = F.zeroifnull(
        _aggregate_over_window(window_sum(F.col("rows")), [key], [_BLOCK])
    )
    offsets_df = (
        blocks_df.groupBy(key, _BLOCK)
        .agg(F.min(_PLACE).alias("first"), F.count("*").alias("rows"))
        .select(key, _BLOCK, (preceding_count - F.col("first")).alias("_shift"))
    )
    joined_df = join_lookup(
        blocks_df, offsets_df, [key, _BLOCK], key_count * task_count(blocks_df)
    )
    return joined_df.select(
        *rows.columns, (F.col(_PLACE) + F.col("_shift")).alias(output_col)
    )


def _checkpoint_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort each partition by ``order_by`` and tag rows with their partition ID and row index.

    Checkpointing keeps both values stable when tasks are retried after executor loss.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = rows.sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({_BLOCK: F.spark_partition_id(), _PLACE: row_index})
    )


def _assign_range_blocks(
    keyed_df: DataFrame, order_by: Sequence[str], block_count: int, row_count: int
) -> DataFrame:
    """Assign rows to range blocks, flagging each block's two boundary keys with ``_at_edge``.

    Block boundaries are quantiles of a hash-based sample, which unlike a random sample is
    deterministic across task retries. Each row's block is found by binary search.
    """
    if block_count == 1:
        return keyed_df.withColumn(_BLOCK, F.lit(0))
    sort_key = F.struct("_key", *order_by)
    block_id = F.col(_BLOCK)
    stride = (
        math.ceil(row_count / min(_SAMPLED_PER_BLOCK * block_count, _MOST_SAMPLED)) or 1
    )
    sampled_df = keyed_df.filter(F.xxhash64(sort_key) % stride == 0)
    sorted_sample_df = sampled_df.agg(
        F.sort_array(F.collect_list(sort_key)).alias("sample")
    )
    quantile_sql = f"n -> get(sample, int(bigint(n) * size(sample) div {block_count}))"
    lower_bounds = sorted_sample_df.selectExpr(
        f"transform(sequence(0, {block_count - 1}), {quantile_sql})"
    ).scalar()
    blocks_df = keyed_df.withColumn(_BLOCK, F.lit(0))
    for bit in reversed(range((block_count - 1).bit_length())):
        meets_bound = F.get(lower_bounds, block_id + 2**bit) <= sort_key
        blocks_df = blocks_df.withColumn(
            _BLOCK, F.when(meets_bound, block_id + 2**bit).otherwise(block_id)
        )
    lower_key, upper_key = (
        F.get(lower_bounds, index)["_key"] for index in (block_id, block_id + 1)
    )
    is_boundary_key = (F.col("_key") == lower_key) | (F.col("_key") == upper_key)
    # explode() blocks predicate pushdown, which would inline the binary search into a filter and
    # multiply the expression's size at every step.
    return blocks_df.withColumn("_at_edge", F.explode(F.array(is_boundary_key)))


def _aggregate_over_window(
    agg: WindowAggregate, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys)
    if agg.over is WindowFrame.LATER:
        # Reverse the sort: Spark recomputes a shrinking frame for every row, but evaluates a
        # growing frame incrementally.
        window = window.orderBy(*map(F.desc, order_by)).rowsBetween(
            *WindowFrame.EARLIER.value
        )
    else:
        window = window.orderBy(*order_by).rowsBetween(*agg.over.value)
    return agg.aggregate(agg.value).over(window)


def _aggregate_across_blocks(
    boundary_df: DataFrame, aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Aggregate the other blocks' partial results for each block's boundary keys.

    Returns at most two rows per block, regardless of input size.
    """
    summaries_df = boundary_df.groupBy("_key", _BLOCK).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )

    def aggregate_other_blocks(name: str, agg: WindowAggregate) -> Column:
        frames = (
            [WindowFrame.EARLIER, WindowFrame.LATER]
            if agg.over is WindowFrame.ALL
            else [agg.over]
        )
        partials = (agg._replace(value=F.col(name), over=frame) for frame in frames)
        return reduce(
            agg.combine,
            (
                _aggregate_over_window(partial, ["_key"], [_BLOCK])
                for partial in partials
            ),
        )

    cross_block_aggs = F.struct(
        *(aggregate_other_blocks(name, agg).alias(name) for name, agg in aggs.items())
    )
    return summaries_df.select("_key", _BLOCK, cross_block_aggs.alias("_outside"))
