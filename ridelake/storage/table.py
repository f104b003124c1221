"""Append, overwrite and merge on plain Parquet, with atomic commits.

Spark writes each batch to a new folder under ``data/``. A small numbered manifest under
``versions/`` then lists the folders that make up the table, together with the job's progress.
Readers use the latest manifest, so they never see a partial write, and data and progress stay
consistent if a job stops at any point. Files are never overwritten or deleted, which keeps
earlier versions available for rollback.

Keyed tables are merge-on-read: a batch is stored as a delta alongside the rows it replaces, so
merge cost scales with batch size. Readers shuffle and deduplicate only the keys in the deltas.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelake.operators.bounded import split_by_bloom_filter
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.files import Journal, Location, WriteConflictError
from ridelake.storage.versions import (
    CompactionPolicy,
    Folder,
    KeySpec,
    PartitionSpec,
    Version,
    group_by_partition,
)

logger = logging.getLogger(__name__)

Resolver = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Reduces the union of existing and new rows to one row per key, given the key columns."""


class Table:
    """A versioned table at ``location``. ``columns`` (DDL) and ``partitioning`` apply on creation.

    Writes use optimistic concurrency: each takes the version it was computed from as ``base`` and
    raises ``WriteConflictError`` if another has been committed since. Extra keyword arguments set
    fields of the new ``Version``.
    """

    def __init__(
        self,
        location: Location,
        columns: str | None = None,
        partitioning: PartitionSpec | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.name = location.path.rpartition("/")[2]
        self._columns = columns
        self._partitioning = partitioning
        self._journal = Journal(location / "versions")
        self._rows_written = 0

    def exists(self) -> bool:
        return len(self._journal) > 0

    def current(self) -> Version:
        """Return the latest version, or an empty one if the table is declared but not created."""
        if version_count := len(self._journal):
            return self.version(version_count - 1)
        if self._columns is None:
            raise FileNotFoundError(f"There is no table in {self.location.path}.")
        schema = StructType.fromDDL(self._columns)
        return Version(
            0, "create", datetime.now(timezone.utc), schema, self._partitioning
        )

    def ensure(self) -> Version:
        """Return the current version, creating the table at version 0 if it doesn't exist."""
        current = self.current()
        if current.number == 0 and not self.exists():
            try:
                self._journal.write(0, current.to_json())
            except WriteConflictError:
                return self.current()
        return current

    def version(self, number: int) -> Version:
        """Return the metadata of version ``number``, even if it has expired."""
        return Version.from_json(self._journal.read(number))

    def kept_version(self, number: int) -> Version:
        """Return version ``number``, or raise ``ValueError`` if it is not a retained version."""
        current = self.current()
        if not current.oldest_kept <= number <= current.number:
            raise ValueError(
                f"{self.location.path} keeps versions {current.oldest_kept} to {current.number}, "
                f"not {number}."
            )
        return self.version(number)

    def history(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        current = self.current()
        return [*map(self.version, range(current.oldest_kept, current.number)), current]

    def unused_folders(self) -> list[str]:
        """List the data folders that no retained version references, except in-progress writes."""
        history = self.history()
        referenced = {folder.path for version in history for folder in version.folders}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        unused = []
        for name in (self.location / "data").folders():
            path = f"data/{name}"
            if int(name.partition("-")[0]) > history[-1].number:
                continue
            children = (
                (self.location / path).folders() if path in referenced_parents else []
            )
            unused += [
                p
                for p in [f"{path}/{c}" for c in children] or [path]
                if p not in referenced
            ]
        return [f"{self.location.path}/{path}" for path in unused]

    def partitions_changed(self, since: int | None, until: Version) -> set[str]:
        """Return the partitions added, rewritten or dropped after version ``since`` (None: all)."""
        old_folders = () if since is None else self.version(since).folders
        return {folder.partition for folder in set(old_folders) ^ set(until.folders)}

    def read(
        self, version: Version | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (by default the current one), optionally limited to ``partitions``."""
        version = version or self.current()
        folders = [
            f
            for f in version.folders
            if partitions is None or f.partition in partitions
        ]
        if version.keying is None:
            return self.scan(version.schema, folders)
        compacted_folders, base_folders, delta_folders = [], [], []
        for base_folder, *deltas in group_by_partition(folders).values():
            (base_folders if deltas else compacted_folders).append(base_folder)
            delta_folders += deltas
        compacted_df = self.scan(version.schema, compacted_folders)
        if not delta_folders:
            return compacted_df
        base_df, deltas = (
            self.scan(version.schema, group) for group in (base_folders, delta_folders)
        )
        keys = version.keying.columns
        candidate_df, unmatched_df = split_by_bloom_filter(base_df, deltas, keys)
        return compacted_df.union(unmatched_df).union(
            _deduplicate_by_key(version.keying, candidate_df.union(deltas), keys)
        )

    def changed(
        self, old: Version, new: Version, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a keyed table's before and after rows for the keys written between two versions.

        A few unchanged keys may be included, identical on both sides. Both use the new schema.
        """
        old_folders, new_folders = (
            {
                f
                for f in version.folders
                if partitions is None or f.partition in partitions
            }
            for version in (old, new)
        )
        changed_by_partition = group_by_partition(old_folders ^ new_folders)
        scan = partial(self.scan, new.schema)
        keying = new.keying or old.keying
        if keying is None:
            return scan(old_folders - new_folders), scan(new_folders - old_folders)
        shared = [
            folder
            for folder in old_folders & new_folders
            if folder.partition in changed_by_partition
        ]
        candidate_df = scan(shared)
        # Keys never change partition, so only folders in the same one can supersede shared rows.
        if siblings := [
            folder
            for name in group_by_partition(shared)
            for folder in changed_by_partition[name]
        ]:
            candidate_df, _ = split_by_bloom_filter(
                candidate_df, scan(siblings), keying.columns
            )
        return tuple(
            _deduplicate_by_key(
                keying, candidate_df.union(scan(exclusive_folders)), keying.columns
            )
            for exclusive_folders in (
                old_folders - new_folders,
                new_folders - old_folders,
            )
        )

    def scan(self, schema: StructType, folders: Iterable[Folder]) -> DataFrame:
        """Read the rows in ``folders``. Columns added after a folder was written are null."""
        paths = [f"{self.location.path}/{folder.path}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self, base: Version, rows: DataFrame) -> list[Folder]:
        """Write ``rows`` to new, uncommitted folders with ``base``'s schema and partitioning."""
        rows = rows.selectExpr(*_stored_columns(base))
        if base.partitioning is None:
            return self._write(base, rows)
        partition_col = F.col(f"`{base.partitioning.name}`")
        if base.partitioning.bounded:
            parallelism = self.spark.sparkContext.defaultParallelism
            return self._write(base, rows.repartition(parallelism, partition_col))
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return self._write(base, rows.hint("rebalance", partition_col))

    def commit(self, base: Version, operation: str, **changes: Any) -> Version:
        """Commit the next version after ``base``."""
        now = datetime.now(timezone.utc)
        rows_written, self._rows_written = self._rows_written, 0
        commit_info = {
            "operation": operation,
            "committed_at": now,
            "rows_written": rows_written,
        }
        version = replace(base, number=base.number + 1, **commit_info, **changes)
        self._journal.write(version.number, version.to_json())
        message = "%s is at version %d (%s, %d rows written)."
        logger.info(
            message, self.location.path, version.number, operation, rows_written
        )
        return version

    def append(self, base: Version, rows: DataFrame, **changes: Any) -> Version:
        """Append ``rows`` to the table."""
        return self._swap(base, [], self.stage(base, rows), changes)

    def replace(self, base: Version, rows: DataFrame, **changes: Any) -> Version:
        """Overwrite the whole table with ``rows``."""
        return self._swap(base, base.folders, self.stage(base, rows), changes)

    def replace_partitions(
        self,
        base: Version,
        rows: DataFrame,
        partitions: Collection[str] = (),
        **changes: Any,
    ) -> Version:
        """Overwrite the partitions present in ``rows`` and drop any others in ``partitions``."""
        staged = self.stage(base, rows)
        replaced_partitions = {folder.partition for folder in staged}.union(partitions)
        old_folders = [
            folder for folder in base.folders if folder.partition in replaced_partitions
        ]
        return self._swap(base, old_folders, staged, changes)

    def merge(
        self,
        base: Version,
        rows: DataFrame,
        keys: Sequence[str],
        resolver: Resolver,
        **changes: Any,
    ) -> Version:
        """Merge ``rows``, which must be unique by key, rewriting the affected partitions.

        All rows with the same key must belong to the same partition.
        """
        return self._merge(base, rows, keys, resolver, list, changes)

    def upsert(
        self,
        base: Version,
        rows: DataFrame,
        keying: KeySpec,
        backlog: CompactionPolicy = CompactionPolicy(),
        **changes: Any,
    ) -> Version:
        """Like ``merge``, keeping the highest-ranked row per key.

        Folders are rewritten only when the ``backlog`` policy selects them for compaction.
        """
        keyed_base = replace(base, keying=keying)
        resolver = partial(_deduplicate_by_key, keying)
        merged = self._merge(
            keyed_base, rows, keying.columns, resolver, backlog.due, changes
        )
        return base if merged is keyed_base else merged

    def restage(
        self, base: Version, rows: DataFrame, num_tasks: int | None = None
    ) -> list[Folder]:
        """Rewrite rows scanned from this table into one staged folder per partition.

        Rows of a keyed table are deduplicated by key. If ``num_tasks`` is omitted, Spark picks
        the number of tasks.
        """
        if base.keying is None:
            # Keep log records clustered by offset range so that readers can skip files.
            names = base.schema.names
            range_columns = (
                POSITION_COLUMNS
                if set(POSITION_COLUMNS) <= set(names)
                else [f"`{n}`" for n in names[:2]]
            )
            return self._write(
                base, _repartition_by_range(base, rows, range_columns, num_tasks)
            )
        keys = base.keying.columns
        return self._resolve(
            base, rows, keys, partial(_deduplicate_by_key, base.keying), num_tasks
        )

    def restage_whole(self, base: Version, folders: Collection[Folder]) -> list[Folder]:
        """Like ``restage``, for ``folders`` whose partitions are each small enough for one file.

        Uses as many tasks as there are partitions, and never splits a partition across tasks.
        """
        partition_columns = _partition_column(base)
        df = _repartition_by_range(
            base, self.scan(base.schema, folders), [], len(group_by_partition(folders))
        )
        if base.keying:
            # With the partition column first, the writer can reuse the deduplication sort.
            df = _deduplicate_by_key(
                base.keying, df, [*partition_columns, *base.keying.columns]
            )
        return self._write(base, df)

    def insert_missing(
        self, base: Version, rows: DataFrame, keys: Sequence[str]
    ) -> Version:
        """Append the ``rows`` with new keys (null-safe match), without rewriting existing data."""
        staged = self.stage(base, rows)
        shared_partitions = (
            group_by_partition(staged).keys() & group_by_partition(base.folders).keys()
        )
        if shared_partitions:
            new_df = self.scan(
                base.schema, [f for f in staged if f.partition in shared_partitions]
            )
            existing_df = self.scan(
                base.schema,
                [f for f in base.folders if f.partition in shared_partitions],
            )
            candidate_df, _ = split_by_bloom_filter(existing_df, new_df, keys)
            join_condition = [F.equal_null(f"new.{key}", f"old.{key}") for key in keys]
            missing_df = new_df.alias("new").join(
                candidate_df.alias("old"), join_condition, "left_anti"
            )
            staged = [
                f for f in staged if f.partition not in shared_partitions
            ] + self.stage(base, missing_df)
        return self._swap(base, [], staged, {})

    def add_columns(self, base: Version, fields: Iterable[StructField]) -> Version:
        """Add any missing columns. No data is rewritten; existing rows read them as null."""
        missing_fields = [
            field for field in fields if field.name not in base.schema.names
        ]
        if not missing_fields:
            return base
        return self.commit(
            base, "add_columns", schema=StructType([*base.schema, *missing_fields])
        )

    def rollback(self, number: int) -> Version:
        """Restore the data, schema and progress of version ``number`` as a new version."""
        current = self.current()
        restored = replace(
            self.kept_version(number),
            number=current.number,
            oldest_kept=current.oldest_kept,
        )
        return self.commit(restored, "rollback", rollbacks=current.rollbacks + 1)

    def _merge(
        self,
        base: Version,
        rows: DataFrame,
        keys: Sequence[str],
        resolver: Resolver,
        select_folders: Callable[[list[Folder]], list[Folder]],
        changes: dict[str, Any],
    ) -> Version:
        staged = self.stage(base, rows)
        folders_by_partition = group_by_partition([*base.folders, *staged])
        affected = (folders_by_partition[folder.partition] for folder in staged)
        to_rewrite = [
            folder
            for folders in affected
            if len(folders) > 1
            for folder in select_folders(folders)
        ]
        if to_rewrite:
            staged += self._resolve(
                base, self.scan(base.schema, to_rewrite), keys, resolver
            )
        return self._swap(base, to_rewrite, staged, changes, "merge")

    def _resolve(
        self,
        base: Version,
        rows: DataFrame,
        keys: Sequence[str],
        resolver: Resolver,
        num_tasks: int | None = None,
    ) -> list[Folder]:
        """Reduce ``rows`` to one row per key and stage the result.

        Keys are unique within a folder, so one shuffle is enough to both resolve and write.
        """
        repartitioned_df = _repartition_by_range(base, rows, keys, num_tasks)
        return self._write(
            base, resolver(repartitioned_df, [*keys, *_partition_column(base)])
        )

    def _write(self, base: Version, rows: DataFrame) -> list[Folder]:
        path = f"data/{base.number + 1:010d}-{uuid.uuid4().hex}"
        observation = Observation()
        target = self.location / path
        writer = rows.observe(observation, F.count("*").alias("n")).write
        writer.parquet(
            target.path, partitionBy=base.partitioning and base.partitioning.name
        )
        self._rows_written += observation.get["n"]
        if base.partitioning is None:
            size, file_count = target.size_and_files()
            return [
                Folder(path, None, size, file_count - (target / "_SUCCESS").exists())
            ]

        def describe_folder(child: str) -> Folder:
            size, file_count = (target / child).size_and_files()
            return Folder(f"{path}/{child}", child.partition("=")[2], size, file_count)

        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    describe_folder, (name for name in target.folders() if "=" in name)
                )
            )

    def _swap(
        self,
        base: Version,
        to_remove: Collection[Folder],
        to_add: list[Folder],
        changes: dict[str, Any],
        operation: str | None = None,
    ) -> Version:
        """Commit folder additions and removals on ``base``. A folder listed in both is removed."""
        if not (to_remove or to_add or changes):
            return base
        removed = set(to_remove)
        folders = tuple(
            folder for folder in (*base.folders, *to_add) if folder not in removed
        )
        operation = operation or ("overwrite" if removed else "append")
        return self.commit(base, operation, folders=folders, **changes)


def _deduplicate_by_key(
    keying: KeySpec, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row per key.

    A window allows column pruning, and stays small because a key has at most one row per folder.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.expr(keying.rank).desc())
    )
    return (
        rows.withColumn("its-place", row_number)
        .filter("`its-place` = 1")
        .drop("its-place")
    )


def _repartition_by_range(
    base: Version, rows: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Range-partition ``rows`` to balance tasks under skew and give files disjoint key ranges."""
    range_columns = [F.expr(expr) for expr in (*_partition_column(base), *keys)]
    df = rows.selectExpr(*_stored_columns(base))
    return (
        df.repartitionByRange(num_tasks, *range_columns)
        if num_tasks
        else df.repartitionByRange(*range_columns)
    )


def _partition_column(version: Version) -> list[str]:
    return [f"`{version.partitioning.name}`"] if version.partitioning else []


def _stored_columns(version: Version) -> list[str]:
    """Return SQL expressions for a version's columns, plus its partition column if it has one."""
    columns = [f"`{name}`" for name in version.schema.names]
    if version.partitioning is None:
        return columns
    return [
        *columns,
        f"{version.partitioning.expression} AS `{version.partitioning.name}`",
    ]
