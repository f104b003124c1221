"""Builders for Kafka log records. All names, addresses and trips are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.logs import FileLog

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
LOG_SCHEMA = pa.schema(
    {
        "kafka_offset": pa.int64(),
        "kafka_partition": pa.int32(),
        "kafka_topic": pa.string(),
        "kafka_timestamp": UTC_TIMESTAMP,
        "kafka_key": pa.string(),
        "kafka_value": pa.string(),
    }
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_millis(text: str) -> int:
    return round(utc(text).timestamp() * 1000)


class KafkaRecord(NamedTuple):
    kafka_offset: int
    kafka_value: str | None
    kafka_partition: int = 0
    kafka_timestamp: datetime = utc("2025-03-10T12:00:00")
    kafka_key: str | None = None
    kafka_topic: str = "test"


def change(op: str | None, row_id, /, ts_ms=1, lsn=1, **image) -> str:
    """Build the JSON value of a CDC event."""
    row = {"id": row_id, **image}
    payload = {
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
        "source": {"ts_ms": ts_ms, "lsn": lsn},
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps({"schema": {}, "payload": payload})


def make_trip_event(
    pickup="2025-03-10T08:15:00", dropoff="2025-03-10T08:30:00", **fields
) -> str:
    """Build the JSON value of a trip event from valid defaults, overridden by ``fields``."""
    event = {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "PULocationID": 1,
        "DOLocationID": 2,
        "fare_amount": 10.0,
        "total_amount": 12.0,
    }
    return json.dumps({**event, **fields})


def make_records(
    values: Iterable[str | None], first_offset: int = 0
) -> list[KafkaRecord]:
    return [
        KafkaRecord(offset, value) for offset, value in enumerate(values, first_offset)
    ]


def make_log_table(records: Iterable[KafkaRecord]) -> pa.Table:
    return pa.Table.from_pylist([record._asdict() for record in records], LOG_SCHEMA)


def log_rows(spark: SparkSession, *values: KafkaRecord | str | None) -> DataFrame:
    """Build a log DataFrame. Raw values are wrapped in records with their index as the offset."""
    records = (
        v if isinstance(v, KafkaRecord) else KafkaRecord(n, v)
        for n, v in enumerate(values)
    )
    return spark.createDataFrame(make_log_table(records))


class AppendableLog(FileLog):
    """A log directory that tests can append files to. Streams one file per micro-batch."""

    @classmethod
    def create(cls, spark: SparkSession, log_dir: Path) -> AppendableLog:
        log_dir.mkdir()
        return cls(spark, str(log_dir), max_bytes_per_batch=1)

    def add(self, *records: KafkaRecord) -> None:
        self.add_table(make_log_table(records))

    def add_table(self, table: pa.Table) -> None:
        file_index = len(os.listdir(self.path))
        file_path = f"{self.path}/{file_index:04d}.parquet"
        pq.write_table(table, file_path)
        mtime = os.path.getmtime(file_path) + file_index
        os.utime(file_path, (mtime, mtime))
