"""Collect and broadcast operations guarded by size checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
_SALT_BUCKETS = 4_096
_BLOOM_FILTER_WORDS = 2**19
_DIMENSION_SALT_BUCKETS = 128


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ValueError if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, found more.")
    return rows


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Left join a possibly skewed ``df`` to a lookup table of fixed-width rows.

    ``table_rows`` is a measured upper bound on the lookup's row count. A small lookup is broadcast.
    Otherwise ``df`` is salted and scanned twice, and each lookup row is replicated only to the
    salts used by its key, so rare keys add no overhead. The salt is a hash of the whole row rather
    than a random number, which keeps it deterministic across task retries.
    """
    if table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def prepare_dimension(dim_df: DataFrame, key: str, is_small: bool) -> DataFrame:
    """Mark a dimension table for a broadcast or salted join in ``join_dimension``.

    ``dim_df`` must be unique on ``key``, and ``is_small`` must come from a size check.
    """
    return (
        F.broadcast(dim_df)
        if is_small
        else dim_df.withMetadata(key, {"salts": _DIMENSION_SALT_BUCKETS})
    )


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left join a possibly skewed ``df`` to a dimension table, scanning ``df`` once.

    A dimension too large to broadcast is replicated to every salt bucket, and ``df`` is salted by
    hashing ``salt_columns``, which should have high cardinality.
    """
    salt_count = dim_df.schema[key].metadata.get("salts")
    if salt_count is None:
        return df.join(dim_df, key, "left")
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_columns), F.lit(salt_count)))
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``reference_df`` and definite non-matches.

    ``df`` is not shuffled: the reference keys populate a broadcast Bloom filter of at most
    ``_BLOOM_FILTER_WORDS`` words. The false positive rate is low up to a few million keys and
    rises gradually beyond that. Key comparison is null-safe.
    """
    hash_sql = f"xxhash64('filter', {', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 24), {_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (6, 12, 18)
        )
    )
    cast_keys_df = reference_df.select(
        *(F.col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("filter-word")).agg(
        F.bit_or(bitmask).alias("filter-bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_df), word_index == F.col("filter-word"), "left"
    )
    might_match = F.equal_null(F.col("filter-bits").bitwiseAND(bitmask), bitmask)
    return tuple(
        probed_df.filter(condition).drop(*bloom_df.columns)
        for condition in (might_match, ~might_match)
    )
