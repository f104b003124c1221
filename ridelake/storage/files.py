"""Helpers for small metadata files stored on the same file system as the data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer commits first. This write had no effect; retrying is safe."""


class Location:
    """A file or folder, accessed through the session's Hadoop configuration.

    ``guard`` is called before any file is created at or under this path, and can raise to abort
    the write.
    """

    def __init__(
        self, spark: SparkSession, path: str, guard: Callable[[], None] = lambda: None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._guard = guard

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}", self._guard)
        child._system = self._system
        return child

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def size_and_files(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count."""
        summary = self._system.getContentSummary(self._handle)
        return summary.getLength(), summary.getFileCount()

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self) -> str:
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> None:
        """Atomically create this file with ``text``. Raise ``WriteConflictError`` if it exists."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._handle
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._guard()
        if self.exists() or not self._system.rename(temp_path, self._handle):
            raise WriteConflictError(f"{self.path} was written by someone else.")


class Journal:
    """An append-only sequence of immutable JSON documents, numbered consecutively from 0."""

    def __init__(self, folder: Location):
        self._folder = folder

    def __len__(self) -> int:
        # Exponential search takes O(log n) lookups, whereas a listing grows linearly with history.
        low, high = -1, 0
        while self._entry(high).exists():
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return high

    def read(self, index: int) -> dict[str, Any]:
        return json.loads(self._entry(index).read_text())

    def write(self, index: int, document: dict[str, Any]) -> None:
        """Write the entry at ``index``. Raise ``WriteConflictError`` if it already exists."""
        self._entry(index).create(json.dumps(document))

    def _entry(self, index: int) -> Location:
        return self._folder / f"{index:010d}.json"
