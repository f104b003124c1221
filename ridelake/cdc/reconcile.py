"""Reconcile a mirror against an extract of its source table and repair mismatches."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import select_changes
from ridelake.cdc.mirror import Mirror
from ridelake.cdc.replay import compute_final_state
from ridelake.cdc.source_tables import EPOCH_MICROS, SOURCE_TABLES
from ridelake.operators.bounded import split_by_bloom_filter
from ridelake.operators.keyed import diff_tables, row_hash, union_with_label
from ridelake.session import checkpoint, run_concurrently
from ridelake.storage.lake import Lake

RANGE_BITS, FINE_BITS = 8, 2


class RepairFailed(RuntimeError):
    """The mirror still differs from the source after a repair."""


def for_each_mirror(
    lake: Lake,
    extracts: Mapping[str, DataFrame],
    compare: Callable[[Mirror, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``compare`` on each stored mirror and its extract, labelling rows by ``source_table``."""
    mirrors = {name: Mirror(lake, SOURCE_TABLES[name]) for name in extracts}
    results = run_concurrently(
        lake.spark, lambda name: compare(mirrors[name], extracts[name]), mirrors
    )
    return union_with_label("source_table", dict(zip(extracts, results)))


def compare_range_checksums(
    mirror_df: DataFrame, extract: DataFrame, bits: int = RANGE_BITS
) -> DataFrame:
    """Return both row counts and whether the checksums match for each range of ``2 ** bits`` ids.

    This detects drift even when row counts match, and costs about as much as a count because only
    sums are shuffled. Mismatched ranges identify the ids to re-extract.
    """
    combined = union_with_label(
        "side",
        {"silver": _align_to_source_schema(mirror_df, extract), "source": extract},
    )
    is_silver = F.col("side") == "silver"
    digest = row_hash(extract.columns)
    ranges = combined.withColumn("first_id", _range_start_id(bits)).groupBy("first_id")
    return ranges.agg(
        (F.col("first_id") + (2**bits - 1)).alias("last_id"),
        F.count_if(is_silver).alias("silver_rows"),
        F.count_if(~is_silver).alias("source_rows"),
        (F.sum(F.when(is_silver, digest).otherwise(-digest)) == 0).alias("agrees"),
    )


def stored_checksums(mirror: Mirror, extract: DataFrame) -> DataFrame:
    """Compare range checksums for a stored mirror, splitting mismatched ranges into subranges.

    Each subrange spans ``2 ** FINE_BITS`` ids. Rows in matching ranges are hashed only once.
    """
    mirror_df, extract = _align_to_stored_types(mirror, extract)
    coarse_ranges = checkpoint(compare_range_checksums(mirror_df, extract))
    mismatched_ranges = coarse_ranges.filter(~F.col("agrees"))

    def filter_candidates(df: DataFrame) -> DataFrame:
        with_range_start = df.withColumn("first_id", _range_start_id(RANGE_BITS))
        return split_by_bloom_filter(with_range_start, mismatched_ranges, ["first_id"])[
            0
        ].drop("first_id")

    fine_ranges = compare_range_checksums(
        filter_candidates(mirror_df), filter_candidates(extract), FINE_BITS
    )
    parent_ranges = mismatched_ranges.select(F.col("first_id").alias("whole"))
    subranges = fine_ranges.join(
        parent_ranges,
        _range_start_id(RANGE_BITS, "first_id") == F.col("whole"),
        "left_semi",
    )
    return coarse_ranges.filter("agrees").union(subranges)


def _range_start_id(bits: int, column: str = "id") -> Column:
    return F.shiftleft(F.shiftright(column, bits), bits)


def _align_to_stored_types(
    mirror: Mirror, extract: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored mirror rows and the extract, cast to double wherever the mirror uses it."""
    mirror_df = mirror.rows(extract.drop("id").columns)
    double_casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in mirror_df.dtypes
        if dtype == "double"
    }
    return mirror_df, extract.withColumns(double_casts)


def audit_stored(mirror: Mirror, extract: DataFrame) -> DataFrame:
    """Run ``find_mismatches`` on the stored mirror and add the ``cause`` of each mismatch.

    Bronze is replayed only for the mismatched ids. The cause is 'damaged' if the stored row differs
    from a replay up to the saved offsets, and 'behind' if unprocessed records will correct it.
    Otherwise the change log itself is wrong and the cause is 'upstream'. Nothing is written to
    the lake.
    """
    mirror_df, extract = _align_to_stored_types(mirror, extract)
    mismatches = checkpoint(find_mismatches(mirror_df, extract))

    def filter_candidates(df: DataFrame) -> DataFrame:
        return split_by_bloom_filter(df, mismatches, ["id"])[0]

    def flag_replay_mismatches(
        df: DataFrame, changes: DataFrame, flag_column: str
    ) -> DataFrame:
        replayed = compute_final_state(changes, mirror.source, mirror_df.columns[1:])
        replay_mismatches = find_mismatches(
            replayed, _align_to_source_schema(filter_candidates(df), extract)
        )
        return replay_mismatches.select("id", F.lit(True).alias(flag_column))

    changes = checkpoint(
        filter_candidates(select_changes(mirror.bronze.read().drop("value_json")))
    )
    applied_changes = changes.filter(
        mirror.bronze.processed(mirror.table.current().progress)
    )
    cause = (
        F.when(F.col("damaged"), "damaged")
        .when(F.col("wrong"), "upstream")
        .otherwise("behind")
    )
    return (
        mismatches.join(
            flag_replay_mismatches(mirror_df, applied_changes, "damaged"), "id", "left"
        )
        .join(flag_replay_mismatches(extract, changes, "wrong"), "id", "left")
        .select(*mismatches.columns, cause.alias("cause"))
    )


def find_mismatches(mirror_df: DataFrame, extract: DataFrame) -> DataFrame:
    """Return ``id``, ``status`` and ``differing_columns`` for rows that differ from ``extract``."""
    columns = sorted(set(extract.columns) - {"id"})
    diff = diff_tables(
        _align_to_source_schema(mirror_df, extract), extract, "id", columns
    )
    change_type = F.col("change_type")
    status = (
        F.when(change_type == "insert", "missing_in_silver")
        .when(change_type == "delete", "missing_in_source")
        .otherwise("different")
    )
    differing_columns = (
        F.when(~F.equal_null(f"old.{c}", f"new.{c}"), c) for c in columns
    )
    return diff.select(
        "id",
        status.alias("status"),
        F.when(change_type == "update", F.concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
    )


def resync(mirror: Mirror, extract: DataFrame) -> DataFrame:
    """Sync the stored mirror with ``extract``, modifying only the mismatched ids.

    Returns the repairs: ``id``, ``op`` (c, u or d) and the source values.
    """
    repairs = checkpoint(_compute_repairs(mirror, extract))
    if not repairs.isEmpty():
        mirror.repair(repairs)
        if not _compute_repairs(mirror, extract).isEmpty():
            raise RepairFailed(
                f"{mirror.source.mirror_name} still differs from its source."
            )
    return repairs


def _compute_repairs(mirror: Mirror, extract: DataFrame) -> DataFrame:
    columns = [column for column in extract.columns if column != "id"]
    mirror_df = mirror.rows(columns)
    epoch_micros = {
        column: F.unix_micros(column)
        for column in _find_text_timestamp_columns(mirror_df, extract)
    }
    expected_df = _cast_to_match(extract.withColumns(epoch_micros), mirror_df)
    change_type = F.col("change_type")
    op = (
        F.when(change_type == "insert", "c")
        .when(change_type == "delete", "d")
        .otherwise("u")
    )
    return diff_tables(mirror_df, expected_df, "id", columns).select(
        "id", op.alias("op"), "new.*"
    )


def _align_to_source_schema(mirror_df: DataFrame, extract: DataFrame) -> DataFrame:
    """Select and cast the mirror's columns to match the source schema."""
    timestamps = {
        c: EPOCH_MICROS.decode(F.col(c))
        for c in _find_text_timestamp_columns(mirror_df, extract)
    }
    return _cast_to_match(mirror_df.withColumns(timestamps), extract)


def _cast_to_match(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return df.select(
        *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in reference_df.schema)
    )


def _find_text_timestamp_columns(mirror_df: DataFrame, extract: DataFrame) -> list[str]:
    """Return the source timestamp columns that the mirror stores as epoch-microsecond strings."""
    string_columns = {name for name, dtype in mirror_df.dtypes if dtype == "string"}
    return [
        name
        for name, dtype in extract.dtypes
        if dtype == "timestamp" and name in string_columns
    ]
