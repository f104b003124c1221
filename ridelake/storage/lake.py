"""The data lake's root folder, containing its tables, stream checkpoints and run journal."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from ridelake.session import get_shared_folder
from ridelake.storage.files import Journal, Location, WriteConflictError
from ridelake.storage.table import Table

logger = logging.getLogger(__name__)

RUN_LEASE = timedelta(minutes=10)
_RENEWALS_PER_LEASE = 4


class LakeLockedError(RuntimeError):
    """Raised when another run holds the lock on the lake."""


class _Lease:
    """A lease stored as the latest run journal entry, acquired by writing the next entry."""

    def __init__(self, runs: Journal, seconds: float):
        self._runs = runs
        self._seconds = seconds
        self._next = len(runs)
        self._until = 0.0
        self._taken = (
            self._next > 0 and runs.read(self._next - 1)["held_until"] > time.time()
        )
        self._lock = threading.RLock()

    def extend(self, seconds: float) -> bool:
        """Set the lease to expire ``seconds`` from now. Return False if another run acquired it."""
        with self._lock:
            if not self._taken:
                expires_at = time.time() + seconds
                try:
                    self._runs.write(
                        self._next, {"held_until": expires_at if seconds else 0}
                    )
                    self._next, self._until = self._next + 1, expires_at
                except WriteConflictError:
                    self._taken = True
            return not self._taken

    def holds(self) -> bool:
        """Return whether this run holds the lease, acquiring it if it is expired and unclaimed."""
        with self._lock:
            return (not self._taken and time.time() < self._until) or self.extend(
                self._seconds
            )

    def renew_until(self, stop_event: threading.Event) -> None:
        while self._seconds and not stop_event.wait(
            self._seconds / _RENEWALS_PER_LEASE
        ):
            try:
                self.extend(self._seconds)
            except Exception:
                logger.exception("The lease wasn't renewed this time.")


class Lake:
    """A data lake under ``root``, a path on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root, self._require_lease)
        self._lease: _Lease | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared folder."""
        return cls(spark, get_shared_folder(spark, "lake"))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Lake:
        """Open an existing lake, or raise so that a mistyped path isn't read as an empty lake."""
        lake = cls(spark, root)
        if not (lake.root / "tables").exists():
            raise FileNotFoundError(f"There is no lake in {root}.")
        return lake

    def location(self, table_name: str) -> Location:
        """Return a table's location, whether or not the table exists."""
        return self.root / "tables" / table_name

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root.path}/checkpoints/{stream_name}"

    def table(self, name: str) -> Table:
        """Return a handle to an existing table."""
        return Table(self.location(name))

    def table_names(self) -> list[str]:
        """Return the names of existing tables in alphabetical order."""
        return [
            name
            for name in (self.root / "tables").folders()
            if self.table(name).exists()
        ]

    @contextmanager
    def exclusive(self, lease: timedelta = RUN_LEASE) -> Iterator[None]:
        """Hold an exclusive lock on the lake for one run, or raise ``LakeLockedError``.

        The lease is renewed in the background, so a killed run blocks others for at most ``lease``.
        A stalled run that loses its lease to another run cannot make further commits.
        """
        runs = Journal(Location(self.spark, f"{self.root.path}/runs"))
        run_lease = _Lease(runs, lease.total_seconds())
        stop_event = threading.Event()
        if not run_lease.holds():
            raise LakeLockedError(f"Another run is working on {self.root.path}.")
        heartbeat = threading.Thread(
            target=run_lease.renew_until, args=[stop_event], daemon=True
        )
        heartbeat.start()
        self._lease = run_lease
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
            self._lease = None
            run_lease.extend(0)

    def _require_lease(self) -> None:
        if self._lease and not self._lease.holds():
            raise LakeLockedError(f"Another run has taken over {self.root.path}.")
