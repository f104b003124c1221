"""CDC streams that write to bronze, mirror tables and the fleet summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.cdc import bronze
from ridelake.cdc.envelope import parse_changes
from ridelake.cdc.mirror import Mirror, select_live_rows
from ridelake.cdc.source_tables import DECODED_DRIVERS, SourceTable
from ridelake.sources.logs import Log, spread
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.storage.versions import Progress
from ridelake.streaming.runner import ONCE, Trigger, start_log_ingestion

# SQL expressions for one driver's contribution to each fleet summary total.
_FLEET_SUMS = {
    "driver_count": "1",
    "active_drivers": "if(active, 1, 0)",
    "rated_drivers": "if(rating IS NULL, 0, 1)",
    "rating_hundredths": "zeroifnull(bigint(rating * 100))",
}


def into_bronze(
    lake: Lake, source: SourceTable, log: Log, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Land a change log in bronze, also the files that arrive after ones with higher offsets."""
    table = bronze.bronze_table(lake, source)
    process_batch = partial(bronze.land, lake, source)
    return start_log_ingestion(
        lake, f"bronze_{source.name}", log, table, process_batch, trigger
    )


def into_tombstones(
    lake: Lake, source: SourceTable, log: Log, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Store a change log's tombstones (records with a null value), which bronze drops."""
    table = bronze.tombstone_table(lake, source)

    def process_batch(batch_df: DataFrame) -> None:
        table.land(batch_df.filter(F.isnull("kafka_value")))

    return start_log_ingestion(
        lake, f"tombstones_{source.name}", log, table, process_batch, trigger
    )


def into_mirror(
    lake: Lake, source: SourceTable, log: Log, trigger: Trigger = ONCE
) -> StreamingQuery:
    """Merge a change log into its mirror table as it arrives, adding new columns as needed."""
    mirror = Mirror(lake, source)

    def process_batch(batch_df: DataFrame) -> None:
        mirror.merge(parse_changes(spread(batch_df)))

    return start_log_ingestion(
        lake, source.mirror_name, log, mirror.table, process_batch, trigger
    )


def into_fleet_summary(lake: Lake, log: Log, trigger: Trigger = ONCE) -> StreamingQuery:
    """Incrementally maintain driver counts and ratings per city.

    Each batch is merged into a decoded mirror. The summary then subtracts the previous rows of
    the changed ids and adds their new ones, which avoids a full recomputation.
    """
    mirror = Mirror(lake, DECODED_DRIVERS)

    def process_batch(batch_df: DataFrame) -> None:
        mirror.merge(parse_changes(spread(batch_df)))
        _update_fleet_summary(_fleet_table(lake), mirror.table)

    return start_log_ingestion(
        lake, "fleet_by_city", log, mirror.table, process_batch, trigger
    )


def read_fleet_summary(lake: Lake) -> DataFrame:
    """Read the fleet summary, with one row per city that has drivers."""
    avg_rating = F.try_divide("rating_hundredths", 100 * F.col("rated_drivers"))
    return (
        _fleet_table(lake)
        .read()
        .withColumn("avg_rating", avg_rating)
        .drop("rating_hundredths")
    )


def _fleet_table(lake: Lake) -> Table:
    totals_ddl = ", ".join(f"{name} bigint" for name in _FLEET_SUMS)
    return Table(lake.location("fleet_by_city"), f"city string, {totals_ddl}")


def _update_fleet_summary(summary: Table, drivers: Table) -> None:
    def compute_contributions(mirror_df: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (
            f"{sign}L * {expr} AS {name}" for name, expr in _FLEET_SUMS.items()
        )
        return select_live_rows(mirror_df, ["city", "active", "rating"]).selectExpr(
            "city", *signed_exprs
        )

    base = summary.ensure()
    drivers_version = drivers.current()
    last_processed = base.progress.version
    if last_processed == drivers_version.number:
        return
    if last_processed is None or last_processed < drivers_version.oldest_kept:
        partials_df = compute_contributions(drivers.read(drivers_version), 1)
    else:
        before_df, after_df = drivers.changed(
            drivers.version(last_processed), drivers_version
        )
        partials_df = (
            summary.read(base)
            .union(compute_contributions(before_df, -1))
            .union(compute_contributions(after_df, 1))
        )
    totals_df = partials_df.groupBy("city").agg(
        *(F.sum(name).alias(name) for name in _FLEET_SUMS)
    )
    summary.replace(
        base,
        totals_df.filter("driver_count > 0"),
        progress=Progress(drivers_version.number),
    )
