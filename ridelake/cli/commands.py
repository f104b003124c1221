"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.cdc import bronze as change_bronze
from ridelake.cdc import history, partial, reconcile
from ridelake.cdc.envelope import select_changes
from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import CUSTOMER_COLUMNS, CUSTOMERS, SOURCE_TABLES
from ridelake.health import alerts, measure
from ridelake.plans import inventory, maintenance
from ridelake.plans.full_run import Retries, run_lake
from ridelake.plans.reports import AUDITS, REPORTS, ReportContext
from ridelake.sources.inputs import LOG_NAMES, read_extracts, read_zones
from ridelake.sources.logs import open_log
from ridelake.sources.offsets import OffsetRange
from ridelake.storage.lake import Lake
from ridelake.streaming import mirrors, monitors, trips
from ridelake.streaming.runner import ONCE, Trigger, await_streams
from ridelake.trips import bronze as event_bronze
from ridelake.trips import gold, publish, recovery, restatement, silver
from ridelake.trips.events import read_trip_file

_MAX_PRINTED_ROWS = 100


def run(spark: SparkSession, args: Namespace) -> None:
    """Run every stage once, from the three logs to gold, health and validation."""
    run_lake(
        Lake(spark, args.lake),
        {name: open_log(spark, getattr(args, name)) for name in LOG_NAMES},
        read_zones(spark, args.zone_lookup),
        read_extracts(spark, args.source),
        args.run_time or _now(),
        Retries(delay_seconds=args.retry_delay),
        args.ledger,
    ).raise_on_failure()
    print("OK: all stages are done and the mirrors match the source tables.")


def cdc_bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest an offset range of a change log into bronze."""
    lake = Lake(spark, args.lake)
    source = SOURCE_TABLES[args.table]
    if args.starting_offsets == "saved":
        start_offsets = change_bronze.get_resume_offsets(lake, source).start
        offsets = OffsetRange(
            start_offsets, OffsetRange.parse(end=args.ending_offsets).end
        )
    else:
        offsets = OffsetRange.parse(args.starting_offsets, args.ending_offsets)
    change_bronze.ingest(lake, source, open_log(spark, args.log), offsets)


def cdc_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge a source table's new bronze rows into its mirror."""
    Mirror(Lake.existing(spark, args.lake), SOURCE_TABLES[args.table]).catch_up()


def cdc_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine change log records that cannot be merged."""
    records = open_log(spark, args.log).read()
    change_bronze.quarantine(Lake(spark, args.lake), SOURCE_TABLES[args.table], records)


def cdc_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate an export and load it into an empty bronze table."""
    target = change_bronze.bronze_table(
        Lake(spark, args.lake), SOURCE_TABLES[args.table]
    )
    export = spark.read.parquet(args.file).select(
        *target.records().columns, "ingested_at"
    )
    change_bronze.copy_without_repeats(export, target)


def cdc_resync(spark: SparkSession, args: Namespace) -> None:
    """Repair mirror rows that differ from the source table."""
    mirror = Mirror(Lake(spark, args.lake), SOURCE_TABLES[args.table])
    repairs = reconcile.resync(
        mirror, read_extracts(spark, args.source, [args.table])[args.table]
    )
    _print("Repairs", repairs.groupBy("op").count())


def cdc_forget_deletes(spark: SparkSession, args: Namespace) -> None:
    """Purge a mirror's delete markers older than a given time."""
    mirror = Mirror(Lake.existing(spark, args.lake), SOURCE_TABLES[args.table])
    mirror.forget_deletes(args.before)


def cdc_changes(spark: SparkSession, args: Namespace) -> None:
    """Print or export the net changes to a mirror since a given version."""
    mirror = Mirror(Lake.existing(spark, args.lake), SOURCE_TABLES[args.table])
    base_version = mirror.table.kept_version(args.since_version)
    current_version = mirror.table.current()
    print(f"The current version is {current_version.number}.")
    _write_or_print(
        "Changes", mirror.changes_between(base_version, current_version), args
    )


def customer_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the customer history table from bronze."""
    lake = Lake.existing(spark, args.lake)
    bronze_df = change_bronze.bronze_table(lake, CUSTOMERS).read()
    history.write_customer_history(lake, select_changes(bronze_df))


def customer_partial(spark: SparkSession, args: Namespace) -> None:
    """Merge new customer changes as partial images, and print or export the resulting rows."""
    customers = partial.catch_up(
        Lake.existing(spark, args.lake), CUSTOMERS, CUSTOMER_COLUMNS
    )
    _write_or_print("Customers", customers, args)


def trip_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the rows of a trip file as events."""
    publish.publish_file(args.file, open_log(spark, args.log))


def trip_bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream the trip log into bronze."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, trips.into_bronze, lake, log)


def trip_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge new bronze trips into silver, once or continuously."""
    lake = Lake(spark, args.lake)
    zones = read_zones(spark, args.zone_lookup)
    silver.catch_up(lake, zones)
    if not args.once:
        _run_stream(args, trips.bronze_into_silver, lake, zones)


def trip_gold(spark: SparkSession, args: Namespace) -> None:
    """Recompute gold aggregates for the days that changed in silver."""
    print(f"Refreshed {len(gold.refresh(Lake.existing(spark, args.lake)))} days.")


def trip_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine trip events that fail validation."""
    event_bronze.quarantine_rejects(
        Lake(spark, args.lake), open_log(spark, args.log).read()
    )


def trip_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill silver with missing trips from a file."""
    zones = read_zones(spark, args.zone_lookup)
    silver.backfill(Lake(spark, args.lake), read_trip_file(spark, args.file), zones)


def trip_replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined trips rejected only for timestamp or number format errors."""
    outcomes = recovery.replay_rejects(
        Lake.existing(spark, args.lake), read_zones(spark, args.zone_lookup)
    )
    _print("Outcomes so far", outcomes.read().groupBy("outcome").count())


def trip_restate(spark: SparkSession, args: Namespace) -> None:
    """Restate silver and gold with a corrected zone lookup, and print or export the changes."""
    lake = Lake.existing(spark, args.lake)
    zones = read_zones(spark, args.zone_lookup)
    _write_or_print("Restated", restatement.restate_zones(lake, zones), args)


def health(spark: SparkSession, args: Namespace) -> None:
    """Record health metrics, recompute and print the alerts, and fail on drift."""
    lake = Lake.existing(spark, args.lake)
    current_run = measure.record_run(
        lake, read_extracts(spark, args.source), args.run_time or _now()
    )
    runs = measure.health_table(lake).read()
    _print("This run", current_run)
    _write_or_print("Runs with alerts", alerts.active_alerts(runs), args)
    _print("Mean lag of the last ten runs", alerts.compute_average_lag(runs))
    _print("Runs with drift", alerts.drift_runs(runs))
    measure.require_no_drift(current_run.first().silver_pg_delta)
    print("OK: the mirrors match the source tables.")


def health_import(spark: SparkSession, args: Namespace) -> None:
    """Import externally stored health records into the health table."""
    measure.import_history(
        Lake(spark, args.lake), measure.read_health_log(spark, args.file)
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Fail if mirror and source row counts differ. Read-only."""
    mirror_ids = measure.read_mirror_ids(Lake.existing(spark, args.lake))
    row_counts = measure.row_count_drift(
        mirror_ids, read_extracts(spark, args.source)
    ).collect()
    for row in row_counts:
        print(
            f"{row.scope}: {row.silver_rows} rows in silver, {row.source_rows} in the source"
        )
    measure.require_no_drift(
        next(row.delta for row in row_counts if row.scope == "total")
    )
    print("OK: the mirrors match the source tables.")


def stream_mirror(spark: SparkSession, args: Namespace) -> None:
    """Stream a change log into its mirror."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, mirrors.into_mirror, lake, SOURCE_TABLES[args.table], log)


def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Count change log events in 15-minute windows as they arrive."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, monitors.into_counts, lake, SOURCE_TABLES[args.table], log)


def stream_silence(spark: SparkSession, args: Namespace) -> None:
    """Track change log activity for reporting inactivity gaps."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, monitors.into_signs_of_life, lake, SOURCE_TABLES[args.table], log)


def stream_fleet(spark: SparkSession, args: Namespace) -> None:
    """Update the per-city driver summary as changes arrive."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, mirrors.into_fleet_summary, lake, log)


def stream_gold(spark: SparkSession, args: Namespace) -> None:
    """Stream the trip log directly into silver and gold."""
    lake = Lake(spark, args.lake)
    log = open_log(spark, args.log)
    _run_stream(args, trips.into_gold, lake, log, read_zones(spark, args.zone_lookup))


def tables(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of every table."""
    lake = Lake.existing(spark, args.lake)
    _print(
        "Tables", inventory.row_counts(lake, lake.table_names()).orderBy("table_name")
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current or an earlier version of a table."""
    lake = Lake.existing(spark, args.lake)
    _write_or_print(
        args.name, inventory.read_table(lake, args.name, args.version), args
    )


def versions(spark: SparkSession, args: Namespace) -> None:
    """List a table's versions with their commit time and operation, newest first."""
    versions_df = inventory.versions(Lake.existing(spark, args.lake), [args.name])
    _write_or_print("Versions", versions_df.orderBy("version", ascending=False), args)


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back a table and its saved offsets to an earlier version."""
    lake = Lake.existing(spark, args.lake)
    with lake.exclusive():
        lake.table(args.name).rollback(args.to_version)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact small files, expire old versions, and print the folders that are no longer used."""
    lake = Lake.existing(spark, args.lake)
    results = maintenance.maintain(lake, keep_versions=args.keep_versions)
    if args.verify:
        _print("Tables", maintenance.verify(lake, results))
    for result in results:
        for folder in result.unused_folders:
            print(folder)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print or export a report on the stored tables."""
    lake = Lake.existing(spark, args.lake)
    context = ReportContext(lake, args.at or _now(), args.zones, args.against)
    _write_or_print(args.report, REPORTS[args.report](context), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Print or export an audit of a folder of input tables."""
    _write_or_print(args.audit, AUDITS[args.audit](spark, args.inputs), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Print or export the result of a Spark SQL query on the lake's tables."""
    inventory.create_views(Lake.existing(spark, args.lake))
    _write_or_print("Result", spark.sql(args.query), args)


def _run_stream(
    args: Namespace, start_query: Callable[..., StreamingQuery], *inputs: object
) -> None:
    trigger = ONCE if args.once else Trigger.every(args.trigger)
    await_streams(start_query(*inputs, trigger), max_seconds=args.max_seconds)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _write_or_print(title: str, df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _print(title, df)


def _print(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_PRINTED_ROWS, truncate=False)
