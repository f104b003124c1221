"""Run each stream to completion on the logs in an input folder, writing to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.cdc.mirror import Mirror, select_live_rows
from ridelake.cdc.queries import for_each_source
from ridelake.cdc.source_tables import DRIVERS, SourceTable
from ridelake.sources.inputs import TRIP_LOG, InputFolder
from ridelake.storage.lake import Lake
from ridelake.streaming import mirrors, monitors, trips
from ridelake.streaming.runner import await_streams
from ridelake.trips.bronze import bronze_table
from ridelake.trips.gold import gold_table
from ridelake.trips.silver import silver_table


def trip_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip log into bronze and return the stored rows."""
    lake = Lake.scratch(spark)
    await_streams(trips.into_bronze(lake, InputFolder(spark, folder).log(TRIP_LOG)))
    return bronze_table(lake).records()


def trip_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip log through bronze into silver and return the stored trips."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    await_streams(trips.into_bronze(lake, inputs.log(TRIP_LOG)))
    await_streams(trips.bronze_into_silver(lake, inputs.zones()))
    return silver_table(lake).read()


def trip_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip log into gold and return the stored totals."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    await_streams(trips.into_gold(lake, inputs.log(TRIP_LOG), inputs.zones()))
    return gold_table(lake).read()


def cdc_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both change logs into their mirrors and return live rows with last-change metadata."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)

    def run_stream(source: SourceTable) -> DataFrame:
        await_streams(mirrors.into_mirror(lake, source, inputs.log(source.log_name)))
        mirror_df = Mirror(lake, source).table.read()
        return select_live_rows(
            mirror_df, ["name", "created_at"], of_last_change=["ts_ms", "source_lsn"]
        )

    return for_each_source(spark, run_stream)


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both change logs and return their event counts by op and 15-minute window."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)

    def run_stream(source: SourceTable) -> DataFrame:
        await_streams(monitors.into_counts(lake, source, inputs.log(source.log_name)))
        return monitors.counts_table(lake, source).read()

    return for_each_source(spark, run_stream)


def source_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both change logs and return the activity gaps in each."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)

    def run_stream(source: SourceTable) -> DataFrame:
        await_streams(
            monitors.into_signs_of_life(lake, source, inputs.log(source.log_name))
        )
        return monitors.signs_of_life_table(lake, source).read()

    return monitors.detect_activity_gaps(for_each_source(spark, run_stream))


def fleet_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stream driver changes into a per-city summary and return it."""
    lake = Lake.scratch(spark)
    await_streams(
        mirrors.into_fleet_summary(
            lake, InputFolder(spark, folder).log(DRIVERS.log_name)
        )
    )
    return mirrors.read_fleet_summary(lake)
