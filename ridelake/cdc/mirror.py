"""Silver for the change path: the current state of a source table, kept by merging its changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.cdc.bronze import bronze_table
from ridelake.cdc.envelope import CHANGE_ORDER, latest_changes, select_changes
from ridelake.cdc.evolution import find_new_keys
from ridelake.cdc.source_tables import SourceTable
from ridelake.functions.json_text import object_entries
from ridelake.functions.utc import instant
from ridelake.operators.bounded import split_by_keys
from ridelake.operators.keyed import differences, side_by_side
from ridelake.session import checkpoint
from ridelake.sources.offsets import Marks
from ridelake.storage.lake import Lake
from ridelake.storage.table import Table
from ridelake.storage.versions import Backlog, Keying, Partitioning, Version

logger = logging.getLogger(__name__)

# The hyphens keep these bookkeeping columns apart from any column that the source can add.
_LAST_CHANGE = "last-change"
_OTHER_KEYS = "other-keys"
_BOOKKEEPING = f"""
    `{_LAST_CHANGE}` struct<
        ts_ms bigint, source_lsn bigint, kafka_offset bigint, kafka_partition int,
        repairs int, op string
    >,
    `{_OTHER_KEYS}` map<string, string>
"""
_KEYING = Keying(["id"], f"`{_LAST_CHANGE}`")

MIN_BUCKETS = 8
BUCKET_BYTES = 512 * 1024**2


class Mirror:
    """The stored mirror of ``source``.

    Each row remembers its last change, and a deleted id stays as a hidden row. A merge keeps the
    later of the stored and the incoming change. The result therefore doesn't depend on how the log
    is cut into batches, on their order or on replays, and an old update never revives a deleted id.

    Rows are stored in hash buckets of the id, whose number doubles whenever they outgrow
    ``bucket_bytes``. Ids scatter over all buckets, so batches wait beside them until the
    ``backlog`` is full, and readers pick the latest row of each waiting id.
    """

    def __init__(
        self,
        lake: Lake,
        source: SourceTable,
        bucket_bytes: int = BUCKET_BYTES,
        backlog: Backlog = Backlog(),
    ):
        self.source = source
        self.bronze = bronze_table(lake, source)
        self._bucket_bytes = bucket_bytes
        self._backlog = backlog
        declared = ", ".join(
            f"{name} {kind.sql}" for name, kind in source.columns.items()
        )
        self.table = Table(
            lake.location(source.mirror_name),
            f"id bigint, {declared}, {_BOOKKEEPING}",
            _id_buckets(MIN_BUCKETS),
        )

    def rows(
        self, columns: Sequence[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """The live rows with ``id`` and ``columns`` (by default all); unknown columns are null."""
        return visible(self.table.read(version), columns)

    def changes_between(
        self, old: Version, new: Version, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """The net row changes from one version to another. Only ids merged since are joined."""
        columns = columns or _value_columns(new.schema.names)
        before, after = (
            visible(side, columns) for side in self.table.changed(old, new)
        )
        return side_by_side(differences(before, after, "id", columns), "id", columns)

    def catch_up(self, up_to: Marks | None = None) -> Version:
        """Merge the bronze rows beyond the saved offsets, and save the new offsets with them.

        ``up_to`` stops at given offsets instead of the end of bronze.
        """
        base = self.table.ensure()
        increment = self.bronze.increment(base.progress, up_to)
        if increment is None:
            logger.info("%s has no new bronze rows.", self.source.mirror_name)
            return base
        return self._merge(
            base, select_changes(increment.rows), progress=increment.progress
        )

    def merge(self, changes: DataFrame) -> Version:
        """Apply upserts and deletes that didn't come through bronze. The offsets stay."""
        return self._merge(self.table.ensure(), changes)

    def repair(self, repairs: DataFrame) -> Version:
        """Force rows to given values: ``id``, ``op`` ('d' removes the row) and the columns to set.

        A repair outranks the change that the row last took, so a replay can't undo it, and any
        later change outranks the repair.
        """
        repairs = repairs.withColumn("id", F.col("id").cast("bigint"))
        forced = [name for name in repairs.columns if name not in ("id", "op")]
        base = self.table.ensure()
        known = {name.lower() for name in base.schema.names}
        base = _with_text_columns(
            base, [name for name in forced if name.lower() not in known]
        )
        stored, _ = split_by_keys(self.table.read(base), repairs, ["id"])
        joined = repairs.alias("new").join(stored.alias("old"), "id", "left")
        last = F.col(_LAST_CHANGE)
        alive = F.col("new.op") != "d"
        other_keys = F.col(_OTHER_KEYS)
        for name in set(forced) - set(base.schema.names):
            other_keys = _with_entry(other_keys, name, F.col(f"new.{name}"))
        rows = joined.select(
            "id",
            *(
                F.when(
                    alive, F.col(f"{'new' if name in forced else 'old'}.{name}")
                ).alias(name)
                for name in _value_columns(base.schema.names)
            ),
            _last_change(
                last.getField, F.zeroifnull(last["repairs"]) + 1, F.col("new.op")
            ),
            F.when(alive, other_keys).alias(_OTHER_KEYS),
        )
        return self._upsert(base, rows)

    def forget_deletes(self, before: datetime) -> Version:
        """Drop the hidden rows of deletes captured before a moment, which otherwise stay for good.

        Choose a moment from before which no change can still arrive, as one would revive its id.
        """
        base = self.table.ensure()
        last = F.col(_LAST_CHANGE)
        is_old = (last["op"] == "d") & (last["ts_ms"] < F.unix_millis(instant(before)))
        return self.table.replace(
            base, self.table.read(base).filter(~is_old.eqNullSafe(True))
        )

    def _merge(self, base: Version, changes: DataFrame, **saved: Any) -> Version:
        image = F.when(F.col("op") != "d", object_entries("after_json")).alias("image")
        latest = checkpoint(
            latest_changes(changes).select(
                "id", image, _last_change(F.col, F.lit(0), F.col("op"))
            )
        )
        base = self._with_columns_for(self._with_enough_buckets(base), latest)
        columns = _value_columns(base.schema.names)
        rows = latest.select(
            "id",
            *(self.source.decode(F.col("image"), column) for column in columns),
            _LAST_CHANGE,
            F.map_filter("image", lambda key, _: ~key.isin("id", *columns)).alias(
                _OTHER_KEYS
            ),
        )
        return self._upsert(base, rows, **saved)

    def _upsert(self, base: Version, rows: DataFrame, **saved: Any) -> Version:
        return self.table.upsert(base, rows, _KEYING, self._backlog, **saved)

    def _with_columns_for(self, base: Version, images: DataFrame) -> Version:
        """``base`` with a column for each new key, to be published together with the rows."""
        keys = find_new_keys(images, ["id", *_value_columns(base.schema.names)])
        if keys.added:
            logger.info("%s gains the columns %s.", self.source.mirror_name, keys.added)
        if keys.skipped:
            logger.warning(
                "%s gets no column for %s.", self.source.mirror_name, keys.skipped
            )
        return _with_text_columns(base, keys.added)

    def _with_enough_buckets(self, base: Version) -> Version:
        buckets = stored = int(base.partitioning.name.rpartition("-")[2])
        while base.size > buckets * self._bucket_bytes:
            buckets *= 2
        if buckets == stored:
            return base
        spread = replace(base, partitioning=_id_buckets(buckets))
        folders = self.table.restage(spread, self.table.scan(base.schema, base.folders))
        return self.table.commit(spread, "rebucket", folders=tuple(folders))


def is_mirror(version: Version) -> bool:
    """Whether a table is a mirror, and so has rows that aren't ``visible``."""
    return _LAST_CHANGE in version.schema.names


def visible(
    stored: DataFrame,
    columns: Sequence[str] | None = None,
    of_last_change: Sequence[str] = (),
) -> DataFrame:
    """What readers see of rows of a mirror's table: the live ids, without the bookkeeping.

    ``of_last_change`` adds fields of the change that made each row, such as ``ts_ms``.
    """
    present = _value_columns(stored.columns)
    last = F.col(_LAST_CHANGE)
    values = (
        F.col(name) if name in present else F.col(_OTHER_KEYS)[name].alias(name)
        for name in (present if columns is None else columns)
    )
    origin = (last[name].alias(name) for name in of_last_change)
    return stored.filter(last["op"] != "d").select("id", *values, *origin)


def _value_columns(names: Sequence[str]) -> list[str]:
    return [name for name in names if name not in ("id", _LAST_CHANGE, _OTHER_KEYS)]


def _last_change(field: Callable[[str], Column], repairs: Column, op: Column) -> Column:
    order = (field(name).alias(name) for name in CHANGE_ORDER)
    return F.struct(*order, repairs.alias("repairs"), op.alias("op")).alias(
        _LAST_CHANGE
    )


def _id_buckets(count: int) -> Partitioning:
    return Partitioning(f"bucket-of-{count}", f"pmod(xxhash64(id), {count})")


def _with_text_columns(base: Version, names: Sequence[str]) -> Version:
    added = [StructField(name, StringType()) for name in names]
    return replace(base, schema=StructType([*base.schema, *added]))


def _with_entry(entries: Column, key: str, value: Column) -> Column:
    entry = F.create_map(F.lit(key), value)
    return F.coalesce(
        F.map_concat(F.map_filter(entries, lambda k, _: k != key), entry), entry
    )
