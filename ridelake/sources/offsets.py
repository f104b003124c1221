"""Offset ranges for partitioned logs, and offset predicates that push down to the Parquet scan."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridelake.operators.bounded import collect_at_most
from ridelake.operators.sized import total_size_bytes

POSITION_COLUMNS = ["kafka_partition", "kafka_offset"]
MAX_PARTITIONS = 100_000

# Kafka's sentinel values for the earliest and latest offsets of a partition.
EARLIEST, LATEST = -2, -1

Watermarks = Mapping[int, int]
"""The highest processed offset of each partition."""

OffsetSpans = Mapping[int, tuple[int, int]]
"""The minimum and maximum offset of each partition."""


@dataclass(frozen=True)
class OffsetRange:
    """A per-partition offset range from ``start`` (inclusive) to ``end`` (exclusive).

    A partition missing from ``start`` begins at its earliest record, and one missing from ``end``
    runs to its latest. The default range covers the whole log.
    """

    start: Mapping[int, int] = field(default_factory=dict)
    end: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, start: str = "earliest", end: str = "latest") -> OffsetRange:
        """Parse Kafka offsets: earliest, latest, ``{"0": 12}`` or ``{"topic": {"0": 12}}``."""
        return cls(
            _parse_bound(start, "earliest", EARLIEST),
            _parse_bound(end, "latest", LATEST),
        )

    @classmethod
    def above(cls, watermarks: Watermarks) -> OffsetRange:
        """Return the range of offsets above each partition's watermark."""
        return cls(
            start={partition: offset + 1 for partition, offset in watermarks.items()}
        )

    def contains(self) -> Column:
        """Return a predicate matching rows within the range."""
        clauses = [
            f"(kafka_partition <> {partition:d} OR kafka_offset {comparison} {offset:d})"
            for comparison, bound in ((">=", self.start), ("<", self.end))
            for partition, offset in bound.items()
        ]
        return F.expr(" AND ".join(clauses) or "true")


FULL_OFFSET_RANGE = OffsetRange()


def _parse_bound(text: str, unbounded_keyword: str, sentinel: int) -> dict[int, int]:
    if text.strip().lower() == unbounded_keyword:
        return {}
    try:
        offsets = json.loads(text)
        if len(offsets) == 1 and isinstance(
            topic_offsets := next(iter(offsets.values())), dict
        ):
            offsets = topic_offsets
        bound = {int(partition): int(offset) for partition, offset in offsets.items()}
    except (ValueError, TypeError, AttributeError) as error:
        raise ValueError(
            f"Expected '{unbounded_keyword}' or offsets by partition: {text!r}"
        ) from error
    bound = {
        partition: offset for partition, offset in bound.items() if offset != sentinel
    }
    if any(offset < 0 for offset in bound.values()):
        raise ValueError(
            f"The only negative offset allowed here is {sentinel}: {text!r}"
        )
    return bound


def is_at_or_below_watermark(watermarks: Watermarks) -> Column:
    """Return a predicate matching rows at or below their partition's watermark."""
    return ~OffsetRange.above(watermarks).contains()


def is_within_spans(spans: OffsetSpans) -> Column:
    """Return a predicate matching rows within their partition's span; false if it has no span."""
    clauses = [
        f"(kafka_partition = {partition:d} AND kafka_offset BETWEEN {first:d} AND {last:d})"
        for partition, (first, last) in spans.items()
    ]
    return F.expr(" OR ".join(clauses) or "false")


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset. Rows that share both are assumed to be identical."""
    return df.dropDuplicates(["kafka_offset", "kafka_partition"])


def collect_offset_spans(df: DataFrame) -> OffsetSpans:
    """Collect the minimum and maximum offset of each log partition in ``df``."""
    return {
        partition: (first, last)
        for partition, first, last in _collect_partition_stats(df)
    }


def collect_spans_and_size(df: DataFrame) -> tuple[OffsetSpans, int]:
    """Collect the offset spans of ``df`` and its in-memory size in bytes, in a single pass."""
    stats = _collect_partition_stats(df, total_size_bytes(df).alias("size"))
    spans = {partition: (first, last) for partition, first, last, _ in stats}
    return spans, sum(row.size for row in stats)


def _collect_partition_stats(df: DataFrame, *extra_aggs: Column) -> list[Row]:
    offset_aggs = F.min("kafka_offset"), F.max("kafka_offset")
    stats_df = df.groupBy("kafka_partition").agg(*offset_aggs, *extra_aggs)
    return collect_at_most(stats_df, MAX_PARTITIONS, "log partitions")
