"""Row history from change logs: SCD Type 2 versions, column-level changes and daily metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.cdc.envelope import CHANGE_ORDER, change_order, with_image_columns
from ridelake.cdc.source_tables import CUSTOMERS, SourceTable
from ridelake.functions import utc
from ridelake.operators.keyed import top_row_per_key
from ridelake.operators.ordered import (
    WindowFrame,
    window_min,
    window_sum,
    with_window_aggregates,
    with_previous_row,
)
from ridelake.session import checkpoint
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table

AUDITED_DRIVER_COLUMNS = ("name", "license_number", "rating", "city", "active")
VERSIONED_CUSTOMER_COLUMNS = ("name", "email", "country", "phone")
_CUSTOMER_HISTORY_COLUMNS = """
    id bigint, version_no bigint, name string, email string, country string, phone string,
    valid_from timestamp, valid_to timestamp, ended_by string, is_current boolean
"""


def _row_transitions(
    changes: DataFrame, source: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Return distinct changes with the resulting ``row`` and ``previous.row`` (null if absent)."""
    row = F.when(F.col("op") != "d", F.struct(*columns)).alias("row")
    states = with_image_columns(changes, source, columns).select(
        "id", *CHANGE_ORDER, row
    )
    return with_previous_row(states.distinct(), ["id"], CHANGE_ORDER, ["row"])


def get_column_changes(
    changes: DataFrame, source: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Return the old and new values, as strings, of each column changed in an existing row.

    Updates carry no before image, so the old value comes from the id's previous change.
    """
    column_comparisons = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"previous.row.{column}").cast("string").alias("old_value"),
            F.col(f"row.{column}").cast("string").alias("new_value"),
        )
        for column in columns
    ]
    return (
        _row_transitions(changes, source, columns)
        .filter(F.col("row") != F.col("previous.row"))
        .select(
            "id", "ts_ms", *POSITION_COLUMNS, F.inline(F.array(*column_comparisons))
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )


def build_scd2_history(
    changes: DataFrame, source: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of each id, with its validity interval.

    A version ends when one of ``columns`` changes or the row is deleted. Changes without a capture
    timestamp can't be ordered and are excluded.
    """
    starts_version = F.isnotnull("row")
    transitions = (
        _row_transitions(changes.filter(F.isnotnull("ts_ms")), source, columns)
        .filter(~F.equal_null("row", "previous.row"))
        .drop("previous")
    )
    versions = with_window_aggregates(
        transitions,
        ["id"],
        CHANGE_ORDER,
        earlier_versions=window_sum(starts_version.cast("int")),
        end=window_min(
            F.struct(*CHANGE_ORDER, starts_version.alias("lives_on")), WindowFrame.LATER
        ),
    )
    ended_by_update = F.col("end.lives_on")
    return versions.filter(starts_version).select(
        "id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        "row.*",
        utc.from_epoch_millis(F.col("ts_ms")).alias("valid_from"),
        utc.from_epoch_millis(F.col("end.ts_ms")).alias("valid_to"),
        F.when(ended_by_update, "update")
        .when(~ended_by_update, "delete")
        .alias("ended_by"),
        F.isnull("end").alias("is_current"),
    )


def write_customer_history(lake: Lake, changes: DataFrame) -> Table:
    """Rebuild and overwrite the SCD Type 2 customer history table."""
    table = Table(lake.location("customer_history"), _CUSTOMER_HISTORY_COLUMNS)
    table.replace(
        table.ensure(),
        build_scd2_history(changes, CUSTOMERS, VERSIONED_CUSTOMER_COLUMNS),
    )
    return table


def with_batch_effect(batches: DataFrame, batch_column: str) -> DataFrame:
    """Add ``inserted``, ``updated`` and ``deleted`` flags for each id's merge outcome per batch.

    ``batches`` has one row per source table, id and ``batch_column``. Its ``last`` column is a
    struct of the change order and op of the id's latest change in that batch. Each id therefore
    has at most one row per batch, however often it changed.
    """
    id_window = Window.partitionBy("id", "source_table").orderBy(batch_column)
    before = F.col("before")
    after = F.greatest("before", "last")
    was_live, is_live = (
        F.coalesce(change["op"] != "d", F.lit(False)) for change in (before, after)
    )
    return batches.withColumn(
        "before",
        F.max("last").over(id_window.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumns(
        {
            "inserted": ~was_live & is_live,
            "updated": was_live & is_live & (after != before),
            "deleted": was_live & ~is_live,
        }
    )


def daily_commits(changes: DataFrame) -> DataFrame:
    """Return row counts and the commit type per mirror, assuming one merge per arrival date."""
    batches = changes.groupBy(
        "id", "source_table", utc.date_of("kafka_timestamp").alias("batch_date")
    ).agg(F.max(F.struct(*CHANGE_ORDER, "op")).alias("last"))
    daily_counts = (
        with_batch_effect(batches, "batch_date")
        .groupBy("source_table", "batch_date")
        .agg(
            *(
                F.count_if(effect).alias(effect)
                for effect in ("inserted", "updated", "deleted")
            )
        )
    )
    cumulative_window = Window.partitionBy("source_table").orderBy("batch_date")
    return daily_counts.withColumns(
        {
            "live_rows": F.sum(F.col("inserted") - F.col("deleted")).over(
                cumulative_window
            ),
            "operation": F.when(F.col("updated") + F.col("deleted") > 0, "overwrite")
            .when(F.col("inserted") > 0, "append")
            .otherwise("none"),
        }
    )


def count_daily_live_rows(
    changes: DataFrame, source: SourceTable, group_column: str
) -> DataFrame:
    """Count ``arrivals`` and end-of-day ``live_rows`` by ``group_column`` on each day with changes.

    Uses a running sum of each group's net changes to avoid expanding every id across every day.
    After the first step, each id or group has at most one row per day.
    """
    daily_deltas = checkpoint(_compute_daily_deltas(changes, source, group_column))
    dates = daily_deltas.select("state_date").distinct()
    calendar = with_window_aggregates(
        dates, [], ["state_date"], day=window_sum(F.lit(1))
    )
    day_count = dates.agg(F.count("*")).scalar()

    group_window = Window.partitionBy("group").orderBy("day")
    intervals = (
        daily_deltas.filter(F.isnotnull("group"))
        .join(calendar, "state_date")
        .select(
            "group",
            "arrivals",
            F.col("day").alias("first_day"),
            F.lead("day").over(group_window).alias("next_move"),
            F.sum("growth").over(group_window).alias("live_rows"),
        )
        .filter(F.col("live_rows") > 0)
        .withColumn("last_day", F.coalesce("next_move", day_count) - 1)
    )
    arrivals = F.when(F.col("day") == F.col("first_day"), F.col("arrivals")).otherwise(
        0
    )
    return (
        intervals.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .join(calendar, "day")
        .select(
            "state_date",
            f"group.{group_column}",
            "live_rows",
            arrivals.alias("arrivals"),
        )
    )


def _compute_daily_deltas(
    changes: DataFrame, source: SourceTable, group_column: str
) -> DataFrame:
    """Compute ``arrivals`` and net ``growth`` per day and ``group`` (null for absent rows)."""
    dated_changes = changes.withColumn(
        "captured_at", utc.from_epoch_millis(F.col("ts_ms"))
    ).select(
        "id",
        utc.date_of("captured_at").alias("state_date"),
        *CHANGE_ORDER,
        "op",
        "after_json",
    )
    latest_per_day = top_row_per_key(
        dated_changes.dropna(subset="state_date"), ["id", "state_date"], change_order()
    )
    current_group = F.when(F.col("op") != "d", F.struct(group_column))
    previous_group = F.lag(current_group).over(
        Window.partitionBy("id").orderBy("state_date")
    )
    transitions = with_image_columns(latest_per_day, source, [group_column]).select(
        "state_date", current_group.alias("entered"), previous_group.alias("left")
    )
    group_changed = (~F.equal_null("entered", "left")).cast("int")
    group_deltas = F.stack(
        F.lit(2), "entered", group_changed, "left", -group_changed
    ).alias("group", "step")
    return (
        transitions.select("state_date", group_deltas)
        .groupBy("state_date", "group")
        .agg(
            F.count_if(F.col("step") > 0).alias("arrivals"),
            F.sum("step").alias("growth"),
        )
    )
