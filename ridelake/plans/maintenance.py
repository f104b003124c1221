"""Table maintenance after many incremental runs: small-file compaction and version expiration.

Expiration makes versions unavailable for reads and rollback, and reports the folders that only
those versions referenced. It deletes nothing. Deletion is left to storage-level cleanup, which can
give in-flight readers time to finish.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keyed import row_hash
from ridelake.plans.inventory import read_table
from ridelake.session import run_concurrently
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import with_merged_stats
from ridelake.storage.table import Table
from ridelake.storage.versions import Folder, Version, group_by_partition

SMALL_FILE_BYTES = 32 * 1024**2
_COMPACTED_FILE_BYTES = 128 * 1024**2
# A day's worth of runs at one every 15 minutes.
RETAINED_VERSIONS = 96


class MaintenanceResult(NamedTuple):
    """Compaction and expiration results for one table."""

    table_name: str
    version_before: int
    folders_before: int
    folders_after: int
    files_before: int
    files_after: int
    versions_expired: int
    versions_kept: int
    unused_folders: list[str]


def maintain(
    lake: Lake,
    table_names: Iterable[str] | None = None,
    keep_versions: int = RETAINED_VERSIONS,
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[MaintenanceResult]:
    """Compact tables (all by default) and expire old versions under the lake's exclusive lock."""

    def maintain_table(name: str) -> MaintenanceResult:
        table = lake.table(name)
        before = table.current()
        expire(table, keep_versions)
        after = compact(table, small_bytes)
        return MaintenanceResult(
            table_name=name,
            version_before=before.number,
            folders_before=len(before.folders),
            folders_after=len(after.folders),
            files_before=sum(folder.files for folder in before.folders),
            files_after=sum(folder.files for folder in after.folders),
            versions_expired=after.oldest_kept - before.oldest_kept,
            versions_kept=after.number - after.oldest_kept + 1,
            unused_folders=table.unused_folders(),
        )

    with lake.exclusive():
        return run_concurrently(
            lake.spark,
            maintain_table,
            lake.table_names() if table_names is None else table_names,
        )


def verify(lake: Lake, results: Sequence[MaintenanceResult]) -> DataFrame:
    """Return the maintenance results with integrity checks computed by reading each table.

    ``rows_intact`` is true if the row checksum is unchanged, and ``rollback_rows`` is the row count
    of the oldest retained version.
    """
    is_before, is_after, is_oldest = (
        F.col("role") == role for role in ("before", "after", "oldest")
    )
    signed_digest = F.when(is_after, F.col("digest")).when(is_before, -F.col("digest"))
    checks_df = (
        reduce(
            DataFrame.union,
            (df for result in results for df in _read_version_digests(lake, result)),
        )
        .toDF("table_name", "role", "digest")
        .groupBy("table_name")
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            (F.sum(signed_digest) == 0).alias("rows_intact"),
            F.count_if(is_oldest).alias("rollback_rows"),
        )
    )
    records = [
        {**result._asdict(), "unused_folders": len(result.unused_folders)}
        for result in results
    ]
    report_df = lake.spark.createDataFrame(pa.Table.from_pylist(records))
    return report_df.join(checks_df, "table_name", "left").fillna(0).fillna(True)


def _read_version_digests(lake: Lake, result: MaintenanceResult) -> Iterator[DataFrame]:
    """Yield (table name, role, row digest) DataFrames for the before, after and oldest versions."""
    name = result.table_name
    table = lake.table(result.table_name)
    before = table.version(result.version_before)
    after = table.current()
    versions = {
        "before": before.number,
        "after": after.number,
        "oldest": after.oldest_kept,
    }
    for role, number in versions.items():
        df = read_table(lake, name, number)
        # If no files were rewritten, a row count is enough and hashing can be skipped.
        needs_hash = role != "oldest" and before.folders != after.folders
        digest = row_hash(df.columns) if needs_hash else F.lit(0)
        yield df.select(F.lit(name), F.lit(role), digest)


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> Version:
    """Rewrite folders with a mean file size below ``small_bytes``, preserving rows and progress.

    For a keyed table, also merge its pending batches so that reads become plain scans.
    """
    base, to_compact = table.current(), set()
    for folders in group_by_partition(base.folders).values():
        small_file_folders = [
            folder for folder in folders if folder.size < small_bytes * folder.files
        ]
        if base.keying and len(folders) > 1:
            to_compact.update(folders)
        elif sum(folder.files for folder in small_file_folders) > 1:
            to_compact.update(small_file_folders)
    if not to_compact:
        return base
    staged = _compact_partitions(table, base, to_compact)
    unchanged = (folder for folder in base.folders if folder not in to_compact)
    compacted = (with_merged_stats(folder, to_compact) for folder in staged)
    return table.commit(base, "compact", folders=(*unchanged, *compacted))


def _compact_partitions(
    table: Table, base: Version, to_compact: set[Folder]
) -> list[Folder]:
    """Rewrite ``to_compact`` and return the staged folders.

    A partitioned write sorts each task's rows, so small partitions aren't packed into one task.
    """
    small_partition_folders = {
        folder
        for folders in group_by_partition(to_compact).values()
        if base.partitioning and _target_file_count(folders) <= 1
        for folder in folders
    }
    staged = (
        table.restage_whole(base, small_partition_folders)
        if small_partition_folders
        else []
    )
    if remaining := to_compact - small_partition_folders:
        staged += table.restage(
            base, table.scan(base.schema, remaining), _target_file_count(remaining)
        )
    return staged


def _target_file_count(folders: Iterable[Folder]) -> int:
    return math.ceil(sum(folder.size for folder in folders) / _COMPACTED_FILE_BYTES)


def expire(table: Table, keep_versions: int = RETAINED_VERSIONS) -> Version:
    """Expire everything older than the last ``keep_versions`` versions that changed the table.

    Maintenance commits don't count toward retention, so frequent runs lose no rollback targets.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version has to be kept.")
    history = table.history()
    base = history[-1]
    data_versions = [
        v.number for v in history if v.operation not in ("compact", "expire")
    ]
    if len(data_versions) <= keep_versions:
        return base
    return table.commit(base, "expire", oldest_kept=data_versions[-keep_versions])
