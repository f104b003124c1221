"""Append-only tables that hold each log record once, and can be read from a saved position."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelake.operators.bounded import collect_at_most
from ridelake.operators.sized import repartition_by_size
from ridelake.sources.logs import spread
from ridelake.sources.offsets import (
    MAX_PARTITIONS,
    POSITION_COLUMNS,
    Watermarks,
    OffsetSpans,
    is_at_or_below_watermark,
    deduplicate_records,
    collect_offset_spans,
    collect_spans_and_size,
    is_within_spans,
)
from ridelake.storage.files import Location
from ridelake.storage.table import Table
from ridelake.storage.versions import Folder, Progress, Version

Transform = Callable[[DataFrame], DataFrame]


class Increment(NamedTuple):
    """Rows that a job hasn't processed, and the progress to save together with its result."""

    rows: DataFrame
    progress: Progress


class LogTable(Table):
    """A table keyed by partition and offset.

    Every row carries ``ingested_at`` and ``landed_in``, the version that added it. Every folder
    knows its offsets and rows, so that landing, catching up and counting don't open the history.
    """

    def __init__(self, location: Location, columns: str):
        super().__init__(location, f"{columns}, ingested_at timestamp, landed_in int")

    def records(self) -> DataFrame:
        """The current rows without the two columns about their landing."""
        return self.read().drop("ingested_at", "landed_in")

    def captured_after(self, version: Version, ts_ms: int | None) -> DataFrame:
        """The rows with a greater ``ts_ms``, from only the folders that have any; all for None."""
        if ts_ms is None:
            return self.read(version)
        recent = (
            f
            for f in version.folders
            if f.newest_ms is not None and f.newest_ms > ts_ms
        )
        return self.scan(version.schema, recent).filter(F.col("ts_ms") > ts_ms)

    def land(
        self,
        log: DataFrame,
        select: Transform | None = None,
        parse: Transform | None = None,
        keeps_all: bool = False,
    ) -> Version:
        """Append the records of a log scan that aren't stored yet, in whatever order they arrive.

        Two steps give them the table's columns. ``select`` runs before the shuffle that removes
        copies, and suits work that drops rows or columns. ``parse`` runs after it, and suits work
        that adds columns. ``keeps_all`` says that neither drops a record, which saves reading back
        what they left. Without a new record, no version is added.
        """
        base, spans = self.ensure(), {}
        if base.folders:
            spans = self._spans_of_new_records(base, log)
            if not spans:
                return base
            log = log.filter(is_within_spans(spans))
        records = select(spread(log)) if select else log
        known_spans = None
        # Files are split by their compressed size, whereas a topic's tasks are capped in records.
        if log.inputFiles():
            spans, size = collect_spans_and_size(log)
            records = repartition_by_size(records, POSITION_COLUMNS, size)
            if keeps_all or not (select or parse):
                known_spans = spans
        fresh = self._not_stored(base, deduplicate_records(records), spans)
        rows = parse(fresh) if parse else fresh
        stamped = rows.withColumn("ingested_at", F.current_timestamp())
        return self.append_records(base, stamped, known_spans)

    def append_records(
        self,
        base: Version,
        rows: DataFrame,
        spans: OffsetSpans | None = None,
        beside: Iterable[StructField] = (),
    ) -> Version:
        """Append rows that have their ``ingested_at``, without looking for copies.

        Unless their exact ``spans`` are given, they are read back to find them. The columns
        ``beside`` go into the files too, without becoming part of the table.
        """
        number, noted = base.number + 1, Observation()
        layout = replace(base, schema=StructType([*base.schema, *beside]))
        # Columns aren't pruned across an observation, so those that aren't written go first.
        columns = (f"`{name}`" for name in layout.schema.names)
        stored = rows.withColumn("landed_in", F.lit(number)).select(*columns)
        if spans is None:
            (folder,) = self.stage(layout, stored)
            parts = self._read_back(base, folder)
        else:
            (folder,) = self.stage(
                layout, stored.observe(noted, *_folder_stats_columns(base))
            )
            parts = [replace(folder, spans=spans, **noted.get)]
        if not any(part.rows for part in parts):
            return base
        landed = replace(with_merged_stats(folder, parts), landed_in=number)
        return self.commit(base, "append", folders=(*base.folders, landed))

    def append_and_scan(
        self, base: Version, rows: DataFrame, spans: OffsetSpans
    ) -> DataFrame:
        """``append_records``, then return ``rows`` with all their columns, from the new folder.

        Columns that the table doesn't take are written beside its own, where its readers don't
        see them and compaction drops them. That saves storing the rows a second time.
        """
        taken = {name.lower() for name in base.schema.names} - {"landed_in"}
        # The hyphen keeps them apart from any column that the table may gain.
        further = {
            name: f"beside-{name}" for name in rows.columns if name.lower() not in taken
        }
        renamed = rows.withColumnsRenamed(further)
        beside = [renamed.schema[name] for name in further.values()]
        added = self.append_records(base, renamed, spans, beside).folders[
            len(base.folders) :
        ]
        return self.scan(renamed.schema, added).toDF(*rows.columns)

    def processed(self, progress: Progress) -> Column:
        """True for the rows that a job with this ``progress`` has read."""
        seen = self.current().number if progress.version is None else progress.version
        return is_at_or_below_watermark(progress.marks) & (F.col("landed_in") <= seen)

    def increment(
        self, progress: Progress, up_to: Watermarks | None = None
    ) -> Increment | None:
        """The rows that ``progress`` doesn't cover, or None if there aren't any.

        These are the rows above their partition's mark, and any that landed below it later, as a
        backfill or a file that arrives out of order does. With ``up_to``, only the partitions
        named there advance, and no further than that. Marks never fall.
        """
        current = self.current()
        marks = progress.marks
        seen = current.number if progress.version is None else progress.version
        folders = [
            folder
            for folder in current.folders
            if folder.landed_in > seen
            or any(
                p not in marks or last > marks[p]
                for p, (_, last) in folder.spans.items()
            )
        ]
        if not folders:
            return None
        reached = {
            partition: last
            for partition, (_, last) in merge_offset_spans(folders).items()
        }
        if up_to is not None:
            reached = {
                p: min(last, up_to[p]) for p, last in reached.items() if p in up_to
            }
        advanced = {
            **marks,
            **{p: max(last, marks.get(p, last)) for p, last in reached.items()},
        }
        rows = self.scan(current.schema, folders).filter(
            ~self.processed(Progress(seen, marks))
        )
        if up_to is not None:
            rows = rows.filter(is_at_or_below_watermark(advanced))
        return Increment(rows, Progress(current.number, advanced))

    def _read_back(self, base: Version, folder: Folder) -> list[Folder]:
        """``folder`` once for each log partition in it, with the figures of that partition."""
        figures = (
            F.min("kafka_offset"),
            F.max("kafka_offset"),
            *_folder_stats_columns(base),
        )
        per_partition = (
            self.scan(base.schema, [folder]).groupBy("kafka_partition").agg(*figures)
        )
        return [
            replace(
                folder, spans={partition: (first, last)}, rows=count, newest_ms=newest
            )
            for partition, first, last, count, newest in collect_at_most(
                per_partition, MAX_PARTITIONS, "log partitions"
            )
        ]

    def _spans_of_new_records(self, base: Version, log: DataFrame) -> OffsetSpans:
        """Found from positions alone, so that the values of a log that is re-read aren't moved."""
        spans = collect_offset_spans(log)
        if not _find_overlapping_folders(base.folders, spans):
            return spans
        return collect_offset_spans(
            self._not_stored(base, log.select(*POSITION_COLUMNS).distinct(), spans)
        )

    def _not_stored(
        self, base: Version, records: DataFrame, spans: OffsetSpans
    ) -> DataFrame:
        folders = _find_overlapping_folders(base.folders, spans)
        if not folders:
            return records
        stored = self.scan(base.schema, folders).filter(is_within_spans(spans))
        return records.join(
            stored.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
        )


def with_merged_stats(folder: Folder, parts: Collection[Folder]) -> Folder:
    """``folder`` with the figures of the ``parts`` whose records it holds."""
    return replace(
        folder,
        spans=merge_offset_spans(parts),
        rows=sum(part.rows for part in parts),
        newest_ms=latest_capture_ms(parts),
        landed_in=max(part.landed_in for part in parts),
    )


def latest_capture_ms(folders: Iterable[Folder]) -> int | None:
    """The greatest ``ts_ms`` in all ``folders``, if they have any."""
    return max((f.newest_ms for f in folders if f.newest_ms is not None), default=None)


def merge_offset_spans(folders: Iterable[Folder]) -> OffsetSpans:
    """The lowest and highest offset of every partition over all ``folders``."""
    joint: dict[int, tuple[int, int]] = {}
    for folder in folders:
        for partition, (first, last) in folder.spans.items():
            lowest, highest = joint.get(partition, (first, last))
            joint[partition] = (min(first, lowest), max(last, highest))
    return joint


def _folder_stats_columns(version: Version) -> tuple[Column, Column]:
    captured = F.col("ts_ms") if "ts_ms" in version.schema.names else F.lit(None)
    return F.count("*").alias("rows"), F.max(captured).alias("newest_ms")


def _find_overlapping_folders(
    folders: Iterable[Folder], spans: OffsetSpans
) -> list[Folder]:
    return [
        folder
        for folder in folders
        if any(
            first <= spans[partition][1] and spans[partition][0] <= last
            for partition, (first, last) in folder.spans.items()
            if partition in spans
        )
    ]
