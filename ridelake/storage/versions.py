"""Table version metadata: Parquet folders, schema and the writing job's progress."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from ridelake.sources.offsets import Watermarks, OffsetSpans


class PartitionSpec(NamedTuple):
    """The SQL expression that partitions a table's rows into ``name=value`` folders.

    ``bounded`` means that a partition stays small at any input volume, so one task can write it.
    """

    name: str
    expression: str
    bounded: bool = False


class KeySpec(NamedTuple):
    """A table's key columns and SQL ranking expression. The highest-ranked row per key is kept."""

    columns: list[str]
    rank: str


@dataclass(frozen=True)
class Folder:
    """An immutable folder of Parquet files.

    Log tables also record its offset ranges, row count, latest capture time, and the latest
    version whose records it contains.
    """

    path: str
    partition: str | None
    size: int
    files: int = field(default=1, compare=False)
    spans: OffsetSpans = field(default_factory=dict, compare=False)
    rows: int = field(default=0, compare=False)
    newest_ms: int | None = field(default=None, compare=False)
    landed_in: int = field(default=0, compare=False)


def group_by_partition(folders: Iterable[Folder]) -> dict[str | None, list[Folder]]:
    """Group folders by partition, preserving their order."""
    grouped: dict[str | None, list[Folder]] = {}
    for folder in folders:
        grouped.setdefault(folder.partition, []).append(folder)
    return grouped


@dataclass(frozen=True)
class CompactionPolicy:
    """Controls when the delta batches in a keyed table's partition are compacted.

    A folder is compacted with all later ones only once their total size exceeds ``max_share`` of
    its own. Beyond ``max_batches``, deltas are merged with each other, so each row is rewritten a
    logarithmic number of times.
    """

    max_share: float = 1.0
    max_batches: int = 16

    def due(self, folders: list[Folder]) -> list[Folder]:
        """Select which of a partition's ``folders``, given oldest first, to compact into one."""
        eligible_indexes = [
            index
            for index, folder in enumerate(folders)
            if sum(later.size for later in folders[index + 1 :])
            > self.max_share * folder.size
        ]
        if 0 in eligible_indexes or len(folders) > 1 + self.max_batches:
            return folders[min(eligible_indexes, default=-2) :]
        return []


@dataclass(frozen=True)
class Progress:
    """The version and offsets up to which the upstream table has been processed."""

    version: int | None = None
    marks: Watermarks = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Versions below ``oldest_kept`` have expired.

    ``rows_written`` counts the rows written to produce this version. ``rollbacks`` counts the
    rollbacks up to and including it.
    """

    number: int
    operation: str
    committed_at: datetime
    schema: StructType
    partitioning: PartitionSpec | None = None
    folders: tuple[Folder, ...] = ()
    progress: Progress = Progress()
    oldest_kept: int = 0
    keying: KeySpec | None = None
    rows_written: int = 0
    rollbacks: int = 0

    @property
    def size(self) -> int:
        return sum(folder.size for folder in self.folders)

    def to_json(self) -> dict[str, Any]:
        return {
            **vars(self),
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
            "folders": [vars(folder) for folder in self.folders],
            "progress": vars(self.progress),
        }

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> Version:
        def parse_folder(entry: dict[str, Any]) -> Folder:
            spans = {
                int(partition): tuple(span)
                for partition, span in entry["spans"].items()
            }
            return Folder(**{**entry, "spans": spans})

        progress = document["progress"]
        partitioning = document["partitioning"]
        watermarks = {
            int(partition): offset for partition, offset in progress["marks"].items()
        }
        return cls(
            number=document["number"],
            operation=document["operation"],
            committed_at=datetime.fromisoformat(document["committed_at"]),
            schema=StructType.fromJson(document["schema"]),
            partitioning=PartitionSpec(*partitioning) if partitioning else None,
            folders=tuple(map(parse_folder, document["folders"])),
            progress=Progress(progress["version"], watermarks),
            oldest_kept=document["oldest_kept"],
            keying=KeySpec(*document["keying"]) if document["keying"] else None,
            rows_written=document["rows_written"],
            rollbacks=document["rollbacks"],
        )
