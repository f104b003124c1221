"""CDC mirror for sources that emit partial row images containing only the changed columns.

Each column takes its value from the latest image that contains it, unless a delete followed that
image. The state per id is therefore a set of max aggregates: the latest change, the latest delete,
and the latest update of each column. Max is associative and commutative, so states can be merged
in any order without collecting or sorting an id's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.bronze import bronze_table
from ridelake.cdc.envelope import change_order, select_changes
from ridelake.cdc.source_tables import SourceTable
from ridelake.functions.json_text import evaluate_once, parse_object_entries
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table


def get_latest_column_updates(
    changes: DataFrame, source: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Return ``changed_at``, ``deleted_at`` and each column's latest ``at`` and ``value`` per id."""
    image = F.col("image")
    is_delete = F.col("op") == "d"

    def build_column_update(column: str) -> Column:
        update = F.struct(
            change_order().alias("at"), source.decode(image, column).alias("value")
        )
        return F.when(~is_delete & F.map_contains_key(image, column), update).alias(
            column
        )

    updates = changes.withColumn(
        "image", evaluate_once(parse_object_entries("after_json"))
    ).select(
        "id",
        change_order().alias("changed_at"),
        F.when(is_delete, change_order()).alias("deleted_at"),
        F.struct(*map(build_column_update, columns)).alias("columns"),
    )
    return _aggregate_latest_updates(updates, ["id"])


def select_live_rows(settings: DataFrame) -> DataFrame:
    """Return ids whose latest change is not a delete, with values set since their last delete."""
    deleted_at = F.col("deleted_at")

    def get_current_value(name: str) -> Column:
        update = F.col("columns")[name]
        is_current = deleted_at.isNull() | (update["at"] > deleted_at)
        return F.when(is_current, update["value"]).alias(name)

    live_rows = settings.filter(~F.equal_null("changed_at", deleted_at))
    return live_rows.select("id", *map(get_current_value, _column_names(settings)))


def catch_up(lake: Lake, source: SourceTable, columns: Sequence[str]) -> DataFrame:
    """Merge bronze rows after the saved offsets into the state table and return the live rows."""
    bronze = bronze_table(lake, source)
    schema = get_latest_column_updates(
        select_changes(bronze.read(partitions=())), source, columns
    ).schema
    table = Table(
        lake.location(f"{source.mirror_name}_settings"), schema.simpleString()
    )
    version = table.ensure()
    if (stored_columns := _column_names(table.read(version, ()))) != list(columns):
        raise ValueError(
            f"{table.location.path} was started with the columns {stored_columns}."
        )
    if increment := bronze.increment(version.progress):
        updates = get_latest_column_updates(
            select_changes(increment.rows), source, columns
        )
        version = table.merge(
            version,
            updates,
            ["id"],
            _aggregate_latest_updates,
            progress=increment.progress,
        )
    return select_live_rows(table.read(version))


def _aggregate_latest_updates(settings: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = (
        F.max(F.col("columns")[name]).alias(name) for name in _column_names(settings)
    )
    return settings.groupBy(*keys).agg(
        F.max("changed_at").alias("changed_at"),
        F.max("deleted_at").alias("deleted_at"),
        F.struct(*columns).alias("columns"),
    )


def _column_names(settings: DataFrame) -> list[str]:
    return settings.schema["columns"].dataType.names
