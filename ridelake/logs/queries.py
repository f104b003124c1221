"""Audit queries for the raw logs, each runnable on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.cdc.envelope import drop_tombstones
from ridelake.logs import audits, marks
from ridelake.operators.keyed import union_with_label
from ridelake.sources.inputs import LOG_NAMES, TRIP_LOG, InputFolder
from ridelake.storage.lake import Lake


def _read_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: InputFolder(spark, folder).log(name).read() for name in LOG_NAMES}


def offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each partition of the three logs for duplicates, empty records and offset gaps."""
    return audits.audit_offsets(union_with_label("log_name", _read_logs(spark, folder)))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot record keys in each log."""
    return audits.find_hot_keys(union_with_label("log_name", _read_logs(spark, folder)))


def moved_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find record keys that span multiple partitions and so have no ordering guarantee."""
    return audits.moved_keys(union_with_label("log_name", _read_logs(spark, folder)))


def advance_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance a scratch copy of the offset watermarks and report each partition's backlog."""
    lake = Lake.scratch(spark)
    marks.save(lake, InputFolder(spark, folder).offset_marks())
    bronze_dfs = {
        name: log_df if name == TRIP_LOG else drop_tombstones(log_df)
        for name, log_df in _read_logs(spark, folder).items()
    }
    return marks.advance_watermarks(lake, bronze_dfs)
