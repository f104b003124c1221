"""CLI subcommand and option definitions."""

from __future__ import annotations

import math
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from ridelake.cdc.source_tables import SOURCE_TABLES
from ridelake.cli import commands
from ridelake.plans.full_run import Retries
from ridelake.plans.maintenance import RETAINED_VERSIONS
from ridelake.plans.reports import AUDITS, REPORTS

_LOG_HELP = "Parquet file or folder, or kafka://host:port/topic"

_OPTIONS = {
    "--lake": {"required": True, "help": "folder that holds the lake"},
    "--table": {
        "required": True,
        "choices": list(SOURCE_TABLES),
        "help": "source table",
    },
    "--log": {"required": True, "help": _LOG_HELP},
    "--customer-log": {"required": True, "help": _LOG_HELP},
    "--driver-log": {"required": True, "help": _LOG_HELP},
    "--trip-log": {"required": True, "help": _LOG_HELP},
    "--starting-offsets": {
        "default": "earliest",
        "help": 'earliest (default), saved, or the first offset per partition as in {"0": 12}',
    },
    "--ending-offsets": {
        "default": "latest",
        "help": "latest (default), or per partition the offset before which to stop",
    },
    "--zone-lookup": {"required": True, "help": "Parquet file of the zones"},
    "--file": {"required": True, "help": "Parquet file or folder to read"},
    "--source": {
        "required": True,
        "help": "JDBC URL of the live database, or a Parquet path with {table} for the table name",
    },
    "--once": {"action": "store_true", "help": "work off what is there and stop"},
    "--trigger": {
        "default": "5 seconds",
        "help": "time between micro-batches, as 'N seconds'",
    },
    "--max-seconds": {
        "type": float,
        "default": math.inf,
        "help": "longest time to run",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "capture time in UTC",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time of the run in UTC (default now)",
    },
    "--retry-delay": {
        "type": float,
        "default": Retries().delay_seconds,
        "help": "seconds before a failed stage is tried again",
    },
    "--ledger": {
        "action": "store_true",
        "help": "record the rows that each stage changed",
    },
    "--keep-versions": {
        "type": int,
        "default": RETAINED_VERSIONS,
        "help": "versions kept per table",
    },
    "--verify": {
        "action": "store_true",
        "help": "also read the tables to compare their rows",
    },
    "--name": {"required": True, "help": "name of a lake table"},
    "--version": {"type": int, "help": "version to read (default the current one)"},
    "--to-version": {"type": int, "required": True, "help": "version to make current"},
    "--since-version": {
        "type": int,
        "required": True,
        "help": "version to compare with",
    },
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "audit": {
        "choices": list(AUDITS),
        "metavar": "AUDIT",
        "help": "one of %(choices)s",
    },
    "query": {"metavar": "QUERY", "help": "SQL in which the tables go by their names"},
    "--inputs": {
        "required": True,
        "help": "folder with each input table as NAME.parquet",
    },
    "--zones": {"help": "Parquet file of the zones, for the reports that need it"},
    "--against": {
        "help": "the source tables as for --source, for the reports that need them"
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "moment to report on, in UTC (default now)",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default print its start)"
    },
}

_STREAM_OPTIONS = "--lake --log --once --trigger --max-seconds"
_COMMANDS = {
    commands.run: (
        "--lake --customer-log --driver-log --trip-log --zone-lookup --source "
        "--run-time --retry-delay --ledger"
    ),
    commands.cdc_bronze: "--lake --table --log --starting-offsets --ending-offsets",
    commands.cdc_silver: "--lake --table",
    commands.cdc_quarantine: "--lake --table --log",
    commands.cdc_deduplicate: "--lake --table --file",
    commands.cdc_resync: "--lake --table --source",
    commands.cdc_forget_deletes: "--lake --table --before",
    commands.cdc_changes: "--lake --table --since-version --output",
    commands.customer_history: "--lake",
    commands.customer_partial: "--lake --output",
    commands.trip_publish: "--file --log",
    commands.trip_bronze: _STREAM_OPTIONS,
    commands.trip_silver: "--lake --zone-lookup --once --trigger --max-seconds",
    commands.trip_gold: "--lake",
    commands.trip_quarantine: "--lake --log",
    commands.trip_backfill: "--lake --file --zone-lookup",
    commands.trip_replay: "--lake --zone-lookup",
    commands.trip_restate: "--lake --zone-lookup --output",
    commands.health: "--lake --source --run-time --output",
    commands.health_import: "--lake --file",
    commands.validate: "--lake --source",
    commands.stream_mirror: f"{_STREAM_OPTIONS} --table",
    commands.stream_counts: f"{_STREAM_OPTIONS} --table",
    commands.stream_silence: f"{_STREAM_OPTIONS} --table",
    commands.stream_fleet: _STREAM_OPTIONS,
    commands.stream_gold: f"{_STREAM_OPTIONS} --zone-lookup",
    commands.tables: "--lake",
    commands.show: "--lake --name --version --output",
    commands.versions: "--lake --name --output",
    commands.rollback: "--lake --name --to-version",
    commands.maintain: "--lake --keep-versions --verify",
    commands.report: "report --lake --zones --against --at --output",
    commands.audit: "audit --inputs --output",
    commands.sql: "query --lake --output",
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments, setting ``action`` to the subcommand's handler."""
    parser = ArgumentParser(
        prog="ridelake", description="Run a job on a ride service's lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)
