"""Reducing, stacking and comparing rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Column, *more: Column
) -> DataFrame:
    """For every key, the row with the greatest ``rank``, and any ``more`` aggregates.

    Nulls in a key are equal. Each task reduces its own rows first, so a key sends at most one row
    per task across the network however many rows it has. The rows are sorted on the way, which is
    fastest with the most varied key column first.
    """
    winner = F.max_by(F.expr(f"struct(* EXCEPT ({', '.join(keys)}))"), rank).alias(
        "_winner"
    )
    best = rows.groupBy(*keys).agg(winner, *more)
    return best.selectExpr(*keys, "_winner.*", *best.columns[len(keys) + 1 :])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of all frames, matched by column name; a column that a frame lacks is null."""
    return reduce(
        lambda done, more: done.unionByName(more, allowMissingColumns=True), frames
    )


def union_labelled(label: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all frames, with each frame's name in a new first column ``label``."""
    return union_all(
        rows.select(F.lit(name).alias(label), "*") for name, rows in frames.items()
    )


def differences(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """The keys on which two tables disagree. Each table has one row per key; null equals null.

    Returns the key, the structs ``old`` and ``new`` (null for a table that lacks the key) and
    ``change_type``.
    """
    old_rows = old.select(key, F.struct(*columns).alias("old"))
    new_rows = new.select(key, F.struct(*columns).alias("new"))
    return changed_rows(old_rows.join(new_rows, key, "full"))


def changed_rows(pairs: DataFrame) -> DataFrame:
    """The rows whose ``old`` and ``new`` differ, typed as 'insert', 'delete' or 'update'."""
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return pairs.filter(~F.equal_null("old", "new")).withColumn(
        "change_type", change_type
    )


def side_by_side(changed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, ``change_type``, and each column as ``old_<name>`` and ``new_<name>``."""
    sides = (
        F.col(side)[c].alias(f"{side}_{c}") for side in ("old", "new") for c in columns
    )
    return changed.select(key, "change_type", *sides)


def row_hash(columns: Sequence[str]) -> Column:
    """A row's 64-bit hash, as a number that can be summed over any table without overflow."""
    # The hash function skips nulls, so it is also told where they are.
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
