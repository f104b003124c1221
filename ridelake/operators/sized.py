"""Repartitioning based on the estimated in-memory size of rows.

Spark sizes scans and shuffles by compressed bytes. Log records compress by 20x or more, so a
default-sized task can hold gigabytes of data when it has to sort them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 128 * 1024**2
_FIELD_BYTES = 8
_MAX_CORES_PER_TASK_LOAD = 8


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], size_bytes: int | None = None
) -> DataFrame:
    """Repartition a flat DataFrame by ``keys``, targeting at most ``TASK_BYTES`` per task.

    A subsequent aggregation on these keys sorts only after the shuffle and needs no second
    shuffle. Best suited to keys with few rows each. If ``size_bytes`` is omitted, estimating it
    takes one pass over ``df``. Data that fits in a single task is returned unchanged.
    """
    if size_bytes is None:
        size_bytes = df.agg(total_size_bytes(df)).first()[0]
    min_partitions = math.ceil(size_bytes / TASK_BYTES)
    if min_partitions <= 1:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min_partitions, min(cores, min_partitions * _MAX_CORES_PER_TASK_LOAD)),
        *keys,
    )


def total_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating a flat DataFrame's in-memory size in bytes."""
    return F.zeroifnull(F.sum(_row_size_bytes(df)))


def _row_size_bytes(df: DataFrame) -> Column:
    varlen_columns = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    fixed_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    return sum(
        (F.zeroifnull(F.octet_length(f"`{name}`")) for name in varlen_columns),
        fixed_bytes,
    )
