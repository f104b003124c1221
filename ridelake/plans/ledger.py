"""An audit ledger of the number of rows that each stage of a run read, changed and wrote.

Each entry records the table versions. The next entry diffs only the keys written since then and
carries the row counts forward, so its cost scales with the batch size. If a run stops before
writing its entry, its changes are included in the next one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridelake.cdc import bronze as change_bronze
from ridelake.cdc.mirror import Mirror, select_live_rows
from ridelake.cdc.source_tables import SOURCE_TABLES
from ridelake.functions.utc import hour_start
from ridelake.operators.keyed import classify_changes, union_all
from ridelake.session import checkpoint
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.storage.versions import Version
from ridelake.trips import bronze, gold, silver
from ridelake.trips.cleaning import GROUPING_KEY

LEDGER_COLUMNS = """
    run_no int, table_name string, input_rows bigint,
    inserted bigint, updated bigint, deleted bigint, row_count bigint, rows_written bigint,
    versions map<string, int>
"""
_CHANGE_TYPES = {"inserted": "insert", "updated": "update", "deleted": "delete"}
_GOLD_KEY = ["pickup_hour", "pickup_zone"]


class _VersionRange(NamedTuple):
    """A table, its version at the previous ledger entry, and its current version."""

    table: Table
    old: Version
    new: Version

    def gained(self) -> int:
        """Return the number of rows added to a log table between the two versions."""
        return sum(f.rows for f in self.new.folders) - sum(
            f.rows for f in self.old.folders
        )

    def written(self) -> int:
        version_numbers = range(self.old.number + 1, self.new.number + 1)
        return sum(
            self.table.version(number).rows_written for number in version_numbers
        )

    def sides(self) -> tuple[DataFrame, DataFrame]:
        return self.table.changed(self.old, self.new)


def ledger_table(lake: Lake) -> Table:
    """Return the ledger table, which has one row per run and loaded table."""
    return Table(lake.location("ledger"), LEDGER_COLUMNS)


def record(lake: Lake) -> Version:
    """Append an entry covering all changes to the loaded tables since the previous entry.

    Input rows are the log records (including tombstones) for bronze, the new bronze rows for
    silver, and the trips upserted into silver for gold. A silver row counts as updated if it now
    comes from a different log record, and a gold row if it aggregates an upserted trip.
    """
    ledger = ledger_table(lake)
    base = ledger.ensure()
    last_run_no = ledger.read(base).agg(F.zeroifnull(F.max("run_no"))).first()[0]
    last_run_rows = ledger.read(base).filter(F.col("run_no") == last_run_no).collect()
    old_versions = last_run_rows[0].versions if last_run_rows else {}
    new_versions = {}
    old_row_counts = {row.table_name: row.row_count for row in last_run_rows}

    def track_versions(table: Table) -> _VersionRange:
        current = table.ensure()
        new_versions[table.name] = current.number
        return _VersionRange(
            table, table.version(old_versions.get(table.name, 0)), current
        )

    def build_entry(version_range: _VersionRange, counts_df: DataFrame) -> DataFrame:
        row_count = (
            old_row_counts.get(version_range.table.name, 0)
            + F.col("inserted")
            - F.col("deleted")
        )
        columns = {
            "table_name": F.lit(version_range.table.name),
            "rows_written": F.lit(version_range.written()),
        }
        return counts_df.withColumns({**columns, "row_count": row_count})

    def build_entry_from_counts(
        version_range: _VersionRange, **counts: int
    ) -> DataFrame:
        metrics = (
            F.lit(counts.get(name, 0)).alias(name)
            for name in ("input_rows", *_CHANGE_TYPES)
        )
        return build_entry(
            version_range, lake.spark.range(1, numPartitions=1).select(*metrics)
        )

    def build_bronze_entry(
        version_range: _VersionRange, tombstone_count: int = 0
    ) -> DataFrame:
        return build_entry_from_counts(
            version_range,
            input_rows=version_range.gained() + tombstone_count,
            inserted=version_range.gained(),
        )

    entries = []
    for source in SOURCE_TABLES.values():
        mirror = Mirror(lake, source)
        cdc_range, mirror_range = track_versions(mirror.bronze), track_versions(
            mirror.table
        )
        changes_df = _diff_rows(
            [select_live_rows(df, [], POSITION_COLUMNS) for df in mirror_range.sides()],
            ["id"],
            POSITION_COLUMNS,
        )
        entries += [
            build_bronze_entry(
                cdc_range,
                track_versions(change_bronze.tombstone_table(lake, source)).gained(),
            ),
            build_entry(mirror_range, _count_changes(changes_df, cdc_range.gained())),
        ]

    bronze_range = track_versions(bronze.bronze_table(lake))
    silver_range = track_versions(silver.silver_table(lake))
    gold_range = track_versions(gold.gold_table(lake))
    upserted_df, trip_counts = _summarize_trip_changes(
        _diff_rows(
            silver_range.sides(), GROUPING_KEY, [*POSITION_COLUMNS, "pickup_zone"]
        )
    )
    gold_changes_df = _diff_gold(*gold_range.sides(), upserted_df)
    entries += [
        build_bronze_entry(bronze_range),
        build_entry_from_counts(
            silver_range, input_rows=bronze_range.gained(), **trip_counts
        ),
        build_entry(
            gold_range,
            _count_changes(
                gold_changes_df, trip_counts["inserted"] + trip_counts["updated"]
            ),
        ),
    ]
    versions_map = F.map_from_arrays(
        F.lit(list(new_versions)), F.lit(list(new_versions.values()))
    )
    entries_df = union_all(entries).withColumns(
        {"run_no": F.lit(last_run_no + 1), "versions": versions_map}
    )
    return ledger.append(base, entries_df.to(base.schema).repartition(1))


def _diff_rows(
    snapshots: Sequence[DataFrame], keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff ``columns`` between the old and new snapshots, using null-safe equality on ``keys``."""
    aliases = ("old", "new")
    combined_df = union_all(
        df.select(*keys, F.struct(*columns).alias(name))
        for name, df in zip(aliases, snapshots)
    )
    return classify_changes(
        combined_df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in aliases))
    )


def _summarize_trip_changes(changes_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the pickup time and zone of the upserted trips, and the counts by change type.

    The counts are observed in the stage that writes the checkpoint, so retried tasks count once.
    """
    observation = Observation()
    upserted_df = changes_df.observe(observation, *_change_type_counts()).filter(
        F.isnotnull("new")
    )
    return (
        checkpoint(upserted_df.select("pickup_datetime", "new.pickup_zone")),
        observation.get,
    )


def _diff_gold(
    before_df: DataFrame, after_df: DataFrame, upserted_df: DataFrame
) -> DataFrame:
    affected_keys = upserted_df.select(
        hour_start("pickup_datetime"), "pickup_zone", F.lit(True)
    )
    old_keys, new_keys = (
        df.select(*_GOLD_KEY, F.lit(False).alias("touched"))
        for df in (before_df, after_df)
    )
    return _diff_rows([old_keys, new_keys.union(affected_keys)], _GOLD_KEY, ["touched"])


def _count_changes(changes_df: DataFrame, input_rows: int) -> DataFrame:
    return changes_df.agg(F.lit(input_rows).alias("input_rows"), *_change_type_counts())


def _change_type_counts() -> list[Column]:
    return [
        F.count_if(F.col("change_type") == change_type).alias(name)
        for name, change_type in _CHANGE_TYPES.items()
    ]
