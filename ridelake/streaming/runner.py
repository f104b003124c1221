"""Helpers to start and await the lake's streaming queries.

Every stream passes its micro-batches to a function that commits to lake tables. The commits are
idempotent, so Spark can safely replay the last batch after a restart. All state is stored in the
tables, so no watermark is needed and late records are never dropped.
"""

from __future__ import annotations

import logging
import math
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.logs import Log, split_micro_batch
from ridelake.storage.files import WriteConflictError
from ridelake.storage.lake import Lake
from ridelake.storage.log_table import LogTable
from ridelake.storage.table import Table

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 5
_CONFLICT_RETRIES = 3
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Trigger:
    """Start a micro-batch every ``seconds``; if None, process the available data and stop."""

    seconds: int | None = None

    @classmethod
    def every(cls, interval: str) -> Trigger:
        """Parse 'N seconds' into a processing-time trigger; any other text means five seconds."""
        match = re.fullmatch(r"([0-9]+)\s*seconds?", interval.strip().lower())
        return cls(int(match[1]) if match else DEFAULT_INTERVAL_SECONDS)

    def options(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.seconds} seconds"}


ONCE = Trigger()


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the lake's checkpoint ``name``.

    A batch is retried if its commit conflicts with another writer, such as a maintenance job.
    """

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(_CONFLICT_RETRIES):
            try:
                process_batch(batch_df)
                return
            except WriteConflictError as conflict:
                logger.warning(
                    "Stream %s repeats batch %d: %s", name, batch_id, conflict
                )
        process_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(process_with_retries).trigger(
        **trigger.options()
    )
    return writer.start(checkpointLocation=lake.stream_checkpoint(name))


def start_log_ingestion(
    lake: Lake,
    name: str,
    log: Log,
    table: Table,
    process_batch: Callable[[DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start streaming ``log`` into ``table`` through ``process_batch``, which must be idempotent.

    Rolling back the table discards data that the stream has written. Each rollback therefore
    gives the stream a new checkpoint, so that it reprocesses the log on its next start.
    """

    def process_in_chunks(batch_df: DataFrame) -> None:
        # Ingesting into a non-empty log table and splitting a batch both scan it several times.
        is_nonempty_log_table = isinstance(table, LogTable) and bool(
            table.current().folders
        )
        with log.opened(
            batch_df, reread=log.needs_portions or is_nonempty_log_table
        ) as records_df:
            for chunk_df in split_micro_batch(records_df, log):
                process_batch(chunk_df)

    rollback_count = table.ensure().rollbacks
    checkpoint_name = (
        f"{name}-after-rollback-{rollback_count}" if rollback_count else name
    )
    return start(lake, checkpoint_name, log.arrivals(), process_in_chunks, trigger)


def await_streams(*queries: StreamingQuery, max_seconds: float = math.inf) -> None:
    """Block until all streams terminate. If one fails, stop the others and raise its error.

    Streams still running after ``max_seconds`` are stopped and resume on their next start.
    """
    deadline = time.monotonic() + max_seconds
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            if time.monotonic() >= deadline:
                logger.warning(
                    "Stopping after %s seconds; work may be left.", max_seconds
                )
                break
    finally:
        for query in queries:
            query.stop()
