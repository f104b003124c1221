"""One scheduled run of the full pipeline: bronze, silver, gold, then health and validation."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import SOURCE_TABLES, SourceTable
from ridelake.health.measure import DriftDetected, record_run, require_no_drift
from ridelake.plans import ledger
from ridelake.session import run_concurrently
from ridelake.sources.inputs import TRIP_LOG
from ridelake.sources.logs import Log
from ridelake.storage.lake import Lake, LakeLockedError
from ridelake.streaming.mirrors import into_bronze as changes_into_bronze
from ridelake.streaming.mirrors import into_tombstones
from ridelake.streaming.runner import await_streams
from ridelake.streaming.trips import into_bronze
from ridelake.trips import gold, silver

logger = logging.getLogger(__name__)

LOADED_TABLES = (
    "bronze_customers",
    "bronze_drivers",
    "bronze_trips",
    "silver_customers",
    "silver_drivers",
    "silver_trips",
    "gold_trips",
)
HEALTH_TABLES = ("health", "alerts")

Phase = Mapping[str, Callable[[], object]]
"""Named stages that run concurrently. They share no state other than the lake's tables."""


class RunFailedError(RuntimeError):
    """Raised when a stage exhausts its retries or fails with a non-retryable error."""


@dataclass(frozen=True)
class Retries:
    """The number of retries for a failed stage and the delay between attempts."""

    count: int = 2
    delay_seconds: float = 60


@dataclass
class RunReport:
    """The outcome of each stage of a run."""

    done: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return not self.failed

    def raise_on_failure(self, *ignored_errors: type[Exception]) -> None:
        """Raise ``RunFailedError`` if a stage failed with an error not in ``ignored_errors``."""
        for name, error in self.failed.items():
            if not isinstance(error, ignored_errors):
                skipped = ", ".join(self.skipped) or "none"
                raise RunFailedError(
                    f"Stage {name}: {error} Stages skipped: {skipped}."
                ) from error


def run_lake(
    lake: Lake,
    logs: Mapping[str, Log],
    zones: DataFrame,
    extracts: Mapping[str, DataFrame],
    run_time: datetime,
    retry_policy: Retries = Retries(),
    write_ledger: bool = False,
) -> RunReport:
    """Bring every table up to date and validate the mirrors.

    Drift fails the run but rolls nothing back. Each stage resumes from persisted state, so a
    failed or interrupted run is recovered by rerunning it.
    """

    def validate() -> None:
        require_no_drift(record_run(lake, extracts, run_time).first().silver_pg_delta)

    phases = build_load_phases(lake, logs, zones, write_ledger)
    return run_phases(lake, [*phases, {"validate": validate}], retry_policy)


def build_load_phases(
    lake: Lake, logs: Mapping[str, Log], zones: DataFrame, write_ledger: bool = False
) -> list[Phase]:
    """Build the log check, bronze, silver and gold phases, plus an optional ledger phase."""

    def ingest(source: SourceTable) -> None:
        streams = (
            [changes_into_bronze, into_tombstones]
            if write_ledger
            else [changes_into_bronze]
        )
        await_streams(
            *(stream(lake, source, logs[source.log_name]) for stream in streams)
        )

    mirrors = {
        source.mirror_name: Mirror(lake, source) for source in SOURCE_TABLES.values()
    }
    phases = [
        {f"check_{name}": log.check for name, log in logs.items()},
        {
            **{
                f"bronze_{name}": partial(ingest, source)
                for name, source in SOURCE_TABLES.items()
            },
            "bronze_trips": lambda: await_streams(into_bronze(lake, logs[TRIP_LOG])),
        },
        {
            **{name: mirror.catch_up for name, mirror in mirrors.items()},
            "silver_trips": partial(silver.catch_up, lake, zones),
        },
        {"gold_trips": partial(gold.refresh, lake)},
    ]
    return (
        [*phases, {"ledger": partial(ledger.record, lake)}] if write_ledger else phases
    )


def run_phases(
    lake: Lake, phases: Sequence[Phase], retry_policy: Retries = Retries()
) -> RunReport:
    """Run the phases in order under the lake's exclusive lock. A failure skips all later phases."""
    report = RunReport()
    with lake.exclusive():
        for phase in phases:
            if report.failed:
                report.skipped += phase
                continue
            errors = run_concurrently(
                lake.spark,
                lambda item: _run_with_retries(*item, retry_policy),
                phase.items(),
            )
            for name, error in zip(phase, errors):
                if error is None:
                    report.done.append(name)
                else:
                    report.failed[name] = error
    return report


def _run_with_retries(
    name: str, stage: Callable[[], object], retry_policy: Retries
) -> Exception | None:
    """Run a stage with retries. Return the final error, or ``None`` on success."""
    retries_left = retry_policy.count
    while True:
        try:
            stage()
            return None
        except (DriftDetected, LakeLockedError) as non_retryable_error:
            logger.error("Stage %s failed: %s", name, non_retryable_error)
            return non_retryable_error
        except Exception as error:
            logger.exception(
                "Stage %s failed with %d retries left.", name, retries_left
            )
            if not retries_left:
                return error
        retries_left -= 1
        time.sleep(retry_policy.delay_seconds)
