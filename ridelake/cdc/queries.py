"""CDC jobs and reports that run against a folder of input tables.

Each job or report takes a Spark session and the input folder. Jobs that write tables use a new
scratch lake.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridelake.cdc import (
    audits,
    bronze,
    evolution,
    history,
    identity,
    partial,
    reconcile,
    replay,
)
from ridelake.cdc.envelope import parse_changes, parse_envelopes, extract_tombstone_ids
from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import (
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    DECODED_DRIVERS,
    DRIVERS,
    SOURCE_TABLES,
    SourceTable,
)
from ridelake.operators.keyed import union_with_label
from ridelake.session import run_concurrently
from ridelake.sources.inputs import InputFolder
from ridelake.sources.logs import spread
from ridelake.sources.offsets import POSITION_COLUMNS, OffsetRange
from ridelake.storage.lake import Lake
from ridelake.storage.versions import Version

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2025, 3, 17, tzinfo=timezone.utc)


def for_each_source(
    spark: SparkSession, job: Callable[[SourceTable], DataFrame]
) -> DataFrame:
    """Run ``job`` concurrently per source and union the results, labelled by ``source_table``."""
    results = run_concurrently(spark, job, SOURCE_TABLES.values())
    return union_with_label("source_table", dict(zip(SOURCE_TABLES, results)))


def read_change_logs(inputs: InputFolder) -> DataFrame:
    """Read and union all change logs, labelled by ``source_table``."""
    logs = {
        name: inputs.log(source.log_name).read()
        for name, source in SOURCE_TABLES.items()
    }
    return spread(union_with_label("source_table", logs))


def load_mirror(lake: Lake, inputs: InputFolder, source: SourceTable) -> Mirror:
    """Ingest a source table's full change log into bronze and merge it into the mirror."""
    bronze.ingest(lake, source, inputs.log(source.log_name))
    mirror = Mirror(lake, source)
    mirror.catch_up()
    return mirror


def _read_changes(spark: SparkSession, folder: str, source: SourceTable) -> DataFrame:
    return parse_changes(InputFolder(spark, folder).records(source.log_name))


def _build_mirror(spark: SparkSession, folder: str, source: SourceTable) -> Mirror:
    mirror = Mirror(Lake.scratch(spark), source)
    mirror.merge(_read_changes(spark, folder, source))
    return mirror


def _read_all_changes(spark: SparkSession, folder: str) -> DataFrame:
    return parse_changes(read_change_logs(InputFolder(spark, folder)))


def _build_mirror_in_two_steps(
    spark: SparkSession, folder: str, source: SourceTable
) -> tuple[Mirror, Version]:
    """Return the fully loaded mirror and its earlier version at the offset watermarks."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    bronze.ingest(lake, source, inputs.log(source.log_name))
    mirror = Mirror(lake, source)
    watermark_version = mirror.catch_up(up_to=inputs.marks()[source.log_name])
    mirror.catch_up()
    return mirror, watermark_version


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both change logs into bronze and return the stored rows."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    return for_each_source(
        spark,
        lambda source: bronze.ingest(
            lake, source, inputs.log(source.log_name)
        ).records(),
    )


def bronze_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only the records above the stored offset watermarks."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    watermarks = inputs.marks()

    def ingest(source: SourceTable) -> DataFrame:
        offsets = OffsetRange.above(watermarks[source.log_name])
        return bronze.ingest(lake, source, inputs.log(source.log_name), offsets).read()

    return for_each_source(spark, ingest).select(
        "source_table",
        *POSITION_COLUMNS,
        "kafka_timestamp",
        "op",
        "ts_ms",
        "source_lsn",
    )


def newest_bronze_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record of each change log, with a truncated preview of its row image."""
    inputs = InputFolder(spark, folder)
    return for_each_source(
        spark, lambda s: bronze.preview_latest_record(inputs.log(s.log_name).read())
    )


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine change records that cannot be merged and return them with the reject reason."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    return for_each_source(
        spark,
        lambda s: bronze.quarantine(lake, s, inputs.log(s.log_name).read()).records(),
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer mirror via bronze and return its rows."""
    mirror = load_mirror(Lake.scratch(spark), InputFolder(spark, folder), CUSTOMERS)
    return mirror.rows(CUSTOMER_COLUMNS)


def silver_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the driver mirror via bronze and return its rows."""
    mirror = load_mirror(Lake.scratch(spark), InputFolder(spark, folder), DRIVERS)
    return mirror.rows(list(DRIVERS.columns))


def drivers_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return live drivers with source types: decimal ``rating`` and timestamp ``created_at``."""
    return replay.compute_final_state(
        _read_changes(spark, folder, DRIVERS), DECODED_DRIVERS
    ).drop("ts_ms")


def key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each row image key and flag whether it is usable as a column."""
    return evolution.compute_key_statistics(
        parse_envelopes(read_change_logs(InputFolder(spark, folder)))
    )


def declared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns and encodings that the source has declared over time."""
    return evolution.declared_columns(read_change_logs(InputFolder(spark, folder)))


def schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Build both mirrors and describe their columns after schema evolution."""

    def describe_schema(source: SourceTable) -> DataFrame:
        mirror_df = _build_mirror(spark, folder, source).rows()
        return evolution.describe_columns(mirror_df, source.columns)

    return for_each_source(spark, describe_schema)


def latest_change_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both logs to the latest change per id, including deletes."""
    return replay.compact_log(_read_all_changes(spark, folder))


def partial_image_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge partial customer images, keeping previous values for columns an update omits."""
    changes = _read_changes(spark, folder, CUSTOMERS)
    return partial.select_live_rows(
        partial.get_latest_column_updates(changes, CUSTOMERS, CUSTOMER_COLUMNS)
    )


def state_as_of(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Reconstruct the customer mirror as of ``cutoff``."""
    changes = _read_changes(spark, folder, CUSTOMERS)
    return replay.compute_state_as_of(changes, cutoff, CUSTOMERS, CUSTOMER_COLUMNS)


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the inserts, updates and deletes a daily merge would apply to each mirror."""
    return history.daily_commits(_read_all_changes(spark, folder))


def rollback_to_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge drivers up to the offset watermarks, merge the rest, then roll back the second merge."""
    mirror, watermark_version = _build_mirror_in_two_steps(spark, folder, DRIVERS)
    mirror.table.rollback(watermark_version.number)
    for version in mirror.table.history():
        logger.info(
            "Version %d: %s, %s",
            version.number,
            version.operation,
            version.committed_at,
        )
    return mirror.rows(list(DRIVERS.columns))


def mirror_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge drivers in two steps and return the change feed between the two stored versions."""
    mirror, watermark_version = _build_mirror_in_two_steps(spark, folder, DRIVERS)
    return mirror.changes_between(
        watermark_version, mirror.table.current(), list(DRIVERS.columns)
    )


def version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the net changes to the customer mirror since the offset watermarks."""
    watermarks = InputFolder(spark, folder).marks()[CUSTOMERS.log_name]
    changes = _read_changes(spark, folder, CUSTOMERS)
    return replay.compute_net_changes_since(
        changes, watermarks, CUSTOMERS, CUSTOMER_COLUMNS
    )


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both mirrors with their source tables, row by row."""
    mismatches = {}
    for source in (CUSTOMERS, DECODED_DRIVERS):
        extract = InputFolder(spark, folder).extract(source.name)
        changes = _read_changes(spark, folder, source)
        mirror_df = replay.compute_final_state(
            changes, source, extract.drop("id").columns
        )
        mismatches[source.name] = reconcile.find_mismatches(mirror_df, extract)
    return union_with_label("source_table", mismatches)


def range_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write both mirrors and use checksums to find the id ranges that differ from the source."""

    def compare_checksums(source: SourceTable) -> DataFrame:
        mirror = _build_mirror(
            spark, folder, DECODED_DRIVERS if source is DRIVERS else source
        )
        extract = InputFolder(spark, folder).extract(source.name)
        return reconcile.stored_checksums(mirror, extract)

    return for_each_source(spark, compare_checksums)


def resync_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored customer mirror from the source extract, and return the repairs."""
    mirror = _build_mirror(spark, folder, CUSTOMERS)
    return reconcile.resync(mirror, InputFolder(spark, folder).extract(CUSTOMERS.name))


def delete_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each deleted id against the tombstones, the mirror and the source table."""
    inputs = InputFolder(spark, folder)
    logs = read_change_logs(inputs)
    source_ids = {name: inputs.extract(name).select("id") for name in SOURCE_TABLES}
    return audits.audit_deletes(
        parse_changes(logs),
        extract_tombstone_ids(logs).select("source_table", "id"),
        union_with_label("source_table", source_ids),
    )


def sequence_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that indicate missing or duplicate events."""
    return audits.sequence_anomalies(_read_all_changes(spark, folder))


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that arrived after a newer change to the same row."""
    return audits.find_out_of_order_changes(_read_all_changes(spark, folder))


def column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of every column change in the drivers table."""
    changes = _read_changes(spark, folder, DRIVERS)
    return history.get_column_changes(
        changes, DECODED_DRIVERS, history.AUDITED_DRIVER_COLUMNS
    )


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every customer version with its validity interval (SCD Type 2)."""
    changes = _read_changes(spark, folder, CUSTOMERS)
    return history.write_customer_history(Lake.scratch(spark), changes).read()


def customer_daily_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count live customers per country at the end of each day."""
    daily_counts = history.count_daily_live_rows(
        _read_changes(spark, folder, CUSTOMERS), CUSTOMERS, "country"
    )
    return daily_counts.withColumnRenamed("live_rows", "live_customers")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the customer ids that are connected by shared emails or phone numbers."""
    return identity.identity_groups(_read_changes(spark, folder, CUSTOMERS))


def approx_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source commit and its log record."""
    return audits.estimate_capture_lag(
        parse_envelopes(read_change_logs(InputFolder(spark, folder)))
    )


def approx_changed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct ids changed per day and per trailing week."""
    return audits.estimate_changed_ids(_read_all_changes(spark, folder))
