"""Helpers for inspecting lake tables: contents, row counts and version history."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.mirror import is_mirror, select_live_rows
from ridelake.operators.keyed import union_all
from ridelake.storage.lake import Lake

_VERSION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "version": pa.int32(),
        "committed_at": pa.timestamp("us", "UTC"),
        "operation": pa.string(),
        "folders": pa.int32(),
        "bytes": pa.int64(),
        "rows_written": pa.int64(),
    }
)


def read_table(lake: Lake, name: str, version: int | None = None) -> DataFrame:
    """Read a table's live rows at ``version``, defaulting to the current version."""
    table = lake.table(name)
    snapshot = table.current() if version is None else table.kept_version(version)
    return (
        select_live_rows(table.read(snapshot))
        if is_mirror(snapshot)
        else table.read(snapshot)
    )


def create_views(lake: Lake) -> None:
    """Register the current version of every table as a temporary view with the same name."""
    for name in lake.table_names():
        read_table(lake, name).createOrReplaceTempView(name)


def row_counts(lake: Lake, table_names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for tables not yet created."""
    table_names = list(table_names)
    names_df = lake.spark.tvf.explode(F.lit(table_names).cast("array<string>")).toDF(
        "table_name"
    )
    table_dfs = (
        read_table(lake, name).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("stored")
        )
        for name in table_names
        if lake.table(name).exists()
    )
    combined_df = union_all([names_df.withColumn("stored", F.lit(False)), *table_dfs])
    return combined_df.groupBy("table_name").agg(
        F.count_if("stored").alias("row_count")
    )


def versions(lake: Lake, table_names: Iterable[str]) -> DataFrame:
    """List the versions that each table can be rolled back to, with commit time and operation."""
    rows = [
        (
            name,
            v.number,
            v.committed_at,
            v.operation,
            len(v.folders),
            v.size,
            v.rows_written,
        )
        for name in table_names
        for v in lake.table(name).history()
    ]
    records = [dict(zip(_VERSION_SCHEMA.names, row)) for row in rows]
    return lake.spark.createDataFrame(pa.Table.from_pylist(records, _VERSION_SCHEMA))
