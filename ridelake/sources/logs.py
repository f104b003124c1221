"""Partitioned log sources: Kafka topics, or Parquet files with the same schema."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.ordered import with_row_numbers
from ridelake.session import task_count
from ridelake.sources.offsets import (
    EARLIEST,
    LATEST,
    FULL_OFFSET_RANGE,
    OffsetRange,
    collect_offset_spans,
)
from ridelake.storage.files import Location

LOG_SCHEMA = (
    "kafka_offset bigint, kafka_partition int, kafka_topic string, "
    "kafka_timestamp timestamp, kafka_key string, kafka_value string"
)
_MAX_TASKS_PER_SPLIT = 8


@dataclass(frozen=True)
class FileLog:
    """A log stored as a single Parquet file or a folder of Parquet files.

    Each micro-batch reads whole files up to ``max_bytes_per_batch``. If ``max_records_per_batch``
    is set, ``split_micro_batch`` then splits it into chunks. ``topic`` and ``partitions`` are only
    used for publishing.
    """

    spark: SparkSession
    path: str
    max_bytes_per_batch: int = 8 * 1024**3
    topic: str = "trips"
    partitions: int = 16
    max_records_per_batch: int | None = None

    @property
    def needs_portions(self) -> bool:
        return self.max_records_per_batch is not None

    def read(self, offsets: OffsetRange = FULL_OFFSET_RANGE) -> DataFrame:
        """Read the records within ``offsets``, including duplicates."""
        return (
            self.spark.read.schema(LOG_SCHEMA)
            .parquet(self.path)
            .filter(offsets.contains())
        )

    def stream(self) -> DataFrame:
        """Stream the log from the oldest file, reading whole files in each micro-batch."""
        # The streaming file source only accepts a single file if it is given as a glob pattern.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        pattern = parent + separator + "{" + _escape_glob(name) + "}"
        reader = self.spark.readStream.schema(LOG_SCHEMA)
        return reader.option("maxBytesPerTrigger", self.max_bytes_per_batch).parquet(
            pattern
        )

    def arrivals(self) -> DataFrame:
        """Stream only the source file path of each row, without reading any data columns."""
        return self.stream().select("_metadata.file_path")

    @contextmanager
    def opened(self, batch_df: DataFrame, reread: bool) -> Iterator[DataFrame]:
        """Yield a batch scan of the files in a micro-batch from ``arrivals``.

        Each pass reads only the columns and offsets it needs, so rows are not cached even when
        ``reread`` is set. Cached rows would take up many times the size of their files.
        """
        paths = sorted(
            _escape_glob(unquote(uri)) for (uri,) in batch_df.distinct().collect()
        )
        yield self.spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def check(self) -> None:
        """Raise if the path does not exist or is missing any ``LOG_SCHEMA`` column."""
        expected = {column.split()[0] for column in LOG_SCHEMA.split(",")}
        missing = expected - set(self.spark.read.parquet(self.path).columns)
        if missing:
            raise ValueError(
                f"{self.path} is no log: it lacks {', '.join(sorted(missing))}."
            )

    def publish(self, events_df: DataFrame) -> None:
        """Append ``kafka_key`` and ``kafka_value`` pairs in order at the next available offsets.

        Events with the same key go to the same log partition. A hot partition is still written
        by multiple tasks.
        """
        partition = F.pmod(F.hash("kafka_key"), F.lit(self.partitions)).alias(
            "kafka_partition"
        )
        partitioned_df = events_df.select("kafka_key", "kafka_value", partition)
        numbered_df = with_row_numbers(
            partitioned_df, "kafka_partition", self.partitions, "ahead"
        )
        spans = (
            collect_offset_spans(self.read())
            if Location(self.spark, self.path).exists()
            else {}
        )
        next_offsets = [
            spans[p][1] + 1 if p in spans else 0 for p in range(self.partitions)
        ]
        numbered_df.select(
            (F.lit(next_offsets)[F.col("kafka_partition")] + F.col("ahead")).alias(
                "kafka_offset"
            ),
            "kafka_partition",
            F.lit(self.topic).alias("kafka_topic"),
            F.current_timestamp().alias("kafka_timestamp"),
            "kafka_key",
            "kafka_value",
        ).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires ``spark-sql-kafka-0-10`` on the classpath.

    The connector can only seek to specific offsets if every partition is listed, so the partition
    count is fetched from the broker unless ``partitions`` is set. ``client`` holds additional
    Kafka client options, such as ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    topic: str
    partitions: int | None = None
    max_records_per_batch: int = 50_000
    max_records_per_task: int = 1_000_000
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    # The connector already limits the micro-batch size, so no splitting is needed.
    needs_portions = False

    def read(self, offsets: OffsetRange = FULL_OFFSET_RANGE) -> DataFrame:
        """Read the records within ``offsets``."""
        kafka_df = (
            self.spark.read.format("kafka")
            .options(**self.batch_options(offsets))
            .load()
        )
        return from_kafka_columns(kafka_df).filter(offsets.contains())

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return from_kafka_columns(reader.load())

    def arrivals(self) -> DataFrame:
        """Return the full ``stream``, since Kafka has no metadata-only feed of new records."""
        return self.stream()

    @contextmanager
    def opened(self, batch_df: DataFrame, reread: bool) -> Iterator[DataFrame]:
        """Yield a micro-batch from ``arrivals``, cached if ``reread`` is set to avoid a refetch."""
        try:
            yield batch_df.persist() if reread else batch_df
        finally:
            batch_df.unpersist()

    def check(self) -> None:
        """Raise if the topic cannot be read."""
        self.read().isEmpty()

    def publish(self, df: DataFrame) -> None:
        """Send ``kafka_key`` and ``kafka_value`` pairs; the producer partitions them by key."""
        writer = df.selectExpr("kafka_key AS key", "kafka_value AS value").write.format(
            "kafka"
        )
        writer.options(**self._connection(), topic=self.topic).save()

    def batch_options(self, offsets: OffsetRange) -> dict[str, str]:
        """Return the connector options for a batch read."""
        options = self._subscription()
        if offsets != FULL_OFFSET_RANGE:
            num_partitions = self.partitions or self._partitions_at_broker()
            for option, bound, default_offset in (
                ("startingOffsets", offsets.start, EARLIEST),
                ("endingOffsets", offsets.end, LATEST),
            ):
                partition_offsets = {
                    p: bound.get(p, default_offset) for p in range(num_partitions)
                }
                options[option] = json.dumps({self.topic: partition_offsets})
        return options

    def stream_options(self) -> dict[str, str]:
        """Return the connector options for a streaming read."""
        return {
            **self._subscription(),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
        }

    def _partitions_at_broker(self) -> int:
        config = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
        }
        admin_client_cls = getattr(
            self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        with closing(admin_client_cls.create(config)) as admin:
            topic_descriptions = (
                admin.describeTopics([self.topic]).allTopicNames().get()
            )
            return len(topic_descriptions[self.topic].partitions())

    def _connection(self) -> dict[str, str]:
        return {**self.client, "kafka.bootstrap.servers": self.servers}

    def _subscription(self) -> dict[str, str]:
        return {
            **self._connection(),
            "subscribe": self.topic,
            # Without these the connector reads each partition, however large, in a single task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(self.max_records_per_task),
        }


Log = FileLog | KafkaLog


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\{}\[\],*?])", r"\\\1", path)


def split_micro_batch(df: DataFrame, log: Log) -> list[DataFrame]:
    """Split a micro-batch into ascending offset ranges of about ``max_records_per_batch`` rows."""
    num_chunks = (
        math.ceil(df.count() / log.max_records_per_batch) if log.needs_portions else 1
    )
    if num_chunks <= 1:
        return [df]
    offset = F.col("kafka_offset")
    quantiles = [n / num_chunks for n in range(1, num_chunks + 1)]
    bounds = sorted(
        set(
            df.agg(F.percentile_approx(offset, quantiles, 1_000 * num_chunks)).first()[
                0
            ]
        )
    )
    remaining_dfs = (
        df.filter((offset > low) & (offset <= high)) for low, high in pairwise(bounds)
    )
    return [df.filter(offset <= bounds[0]), *remaining_dfs]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a raw log scan if it has too few input splits to use the available cores.

    Parsing costs several times more than shuffling the raw text. A large log is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = task_count(df)
    if not 0 < num_splits <= num_cores * 3 // 4:
        return df
    return df.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT))


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the connector's columns to match ``LOG_SCHEMA`` and cast key and value to strings."""
    return kafka_df.selectExpr(
        *(
            f"`{name}` AS kafka_{name}"
            for name in ("offset", "partition", "topic", "timestamp")
        ),
        *(f"cast(`{name}` AS string) AS kafka_{name}" for name in ("key", "value")),
    )


def open_log(spark: SparkSession, uri: str) -> Log:
    """Return the log source for a file path or a ``kafka://host:port/topic`` URI.

    Both accept options as a query string, such as
    ``?max_records_per_batch=1000&kafka.security.protocol=SSL``.
    """
    parsed = urlsplit(uri)
    params = dict(parse_qsl(parsed.query))
    client_config = {
        name: value for name, value in params.items() if name.startswith("kafka.")
    }
    options = {
        name: int(value) for name, value in params.items() if name not in client_config
    }
    if parsed.scheme != "kafka":
        return FileLog(spark, uri.rpartition("?")[0] if options else uri, **options)
    return KafkaLog(
        spark, parsed.netloc, parsed.path.lstrip("/"), client=client_config, **options
    )
