"""CLI entry point. Exits with 0 on success, 1 on drift or a failed run, and 2 on invalid input."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridelake.cli.arguments import parse_arguments
from ridelake.health.measure import DriftDetected
from ridelake.plans.full_run import RunFailedError
from ridelake.session import build_session
from ridelake.storage.lake import LakeLockedError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a session if ``spark`` is not given."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    session = spark or build_session(f"ridelake-{args.command}")
    try:
        args.action(session, args)
    except (DriftDetected, RunFailedError, LakeLockedError) as error:
        print(f"FAILED: {error}")
        return 1
    except (FileNotFoundError, ValueError) as error:
        print(f"ERROR: {error}", file=sys.stderr)
        return 2
    finally:
        if spark is None:
            session.stop()
    return 0
