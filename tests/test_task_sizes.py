"""Test how much data a single Spark task has to hold. All records are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from ridelake.cdc.bronze import copy_without_repeats
from ridelake.plans import maintenance
from ridelake.sources.logs import LOG_SCHEMA, FileLog, KafkaLog
from ridelake.storage.log_table import LogTable
from ridelake.storage.table import Table
from ridelake.storage.versions import KeySpec, PartitionSpec
from ridelake.streaming.runner import ONCE, start_log_ingestion, await_streams
from tests.support.compare import rows
from tests.support.records import AppendableLog, KafkaRecord, log_rows
from tests.support.traffic import max_rows_sorted_per_task, collect_task_metrics

RECORDS, VALUE_BYTES = 10_000, 10_000


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory) -> str:
    """Write a log as one highly compressed file (200 MB decoded) containing every record twice."""
    path = str(tmp_path_factory.mktemp("dense") / "log")
    spark.range(0, 2 * RECORDS, 1, 1).selectExpr(
        f"id % {RECORDS} AS kafka_offset",
        "0 AS kafka_partition",
        "'test' AS kafka_topic",
        "timestamp_seconds(0) AS kafka_timestamp",
        "string(NULL) AS kafka_key",
        f"rpad(string(id % {RECORDS}), {VALUE_BYTES}, 'x') AS kafka_value",
    ).write.parquet(path, compression="zstd")
    return path


def test_ingestion_sorts_highly_compressed_file_in_multiple_tasks(
    spark, lake, dense, tmp_path
):
    table = LogTable(lake.location("records"), LOG_SCHEMA)
    ingest = partial(table.land, spark.read.parquet(dense))
    assert max_rows_sorted_per_task(spark, tmp_path / "events", ingest) < 1.2 * RECORDS
    ingested_df = table.read().select("kafka_offset", F.octet_length("kafka_value"))
    assert rows(ingested_df) == [(offset, VALUE_BYTES) for offset in range(RECORDS)]


def make_table_with_pending_batch(spark, lake, partition_expr: str) -> Table:
    """Create a table of 8,000 rows, then upsert a newer revision of every seventh row."""
    schema = "id bigint, revision int, text string"
    table = Table(lake.location("keyed"), schema, PartitionSpec("part", partition_expr))
    for revision, step in ((1, 1), (2, 7)):
        batch_df = spark.range(0, 8_000, step).selectExpr(
            "id", f"{revision} AS revision", "sha2(string(id), 256) AS text"
        )
        table.upsert(table.ensure(), batch_df, KeySpec(["id"], "revision"))
    return table


def assert_latest_revisions(table: Table) -> None:
    expected = [(n, 1 if n % 7 else 2) for n in range(8_000)]
    assert rows(table.read().select("id", "revision")) == expected


def test_compaction_sorts_small_partitions_separately_into_one_file_each(
    spark, lake, tmp_path
):
    table = make_table_with_pending_batch(spark, lake, "id % 8")
    compact = partial(maintenance.compact, table)
    assert max_rows_sorted_per_task(spark, tmp_path / "events", compact) < 3_000
    compacted_version = table.current()
    assert [folder.files for folder in compacted_version.folders] == [1] * 8
    assert compact().number == compacted_version.number
    assert_latest_revisions(table)


def test_compaction_splits_only_partitions_above_target_file_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(maintenance, "_COMPACTED_FILE_BYTES", 100_000)
    table = make_table_with_pending_batch(spark, lake, "least(id div 500, 2)")
    file_counts = {
        folder.partition: folder.files for folder in maintenance.compact(table).folders
    }
    assert file_counts["0"] == file_counts["1"] == 1 < file_counts["2"]
    assert_latest_revisions(table)


def follow_to_the_end(lake, log: FileLog, table: LogTable) -> None:
    await_streams(start_log_ingestion(lake, table.name, log, table, table.land, ONCE))


def test_file_stream_tasks_do_not_read_decoded_copy_of_batch(
    spark, lake, dense, tmp_path
):
    table = LogTable(lake.location("records"), LOG_SCHEMA)
    log = FileLog(spark, dense, max_records_per_batch=RECORDS)
    tasks = collect_task_metrics(
        spark, tmp_path / "events", partial(follow_to_the_end, lake, log, table)
    )
    assert (
        max(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < RECORDS * VALUE_BYTES / 10
    )
    assert len(table.current().folders) == 2
    assert rows(table.read().select("kafka_offset")) == [(n,) for n in range(RECORDS)]


def test_file_stream_handles_special_characters_in_path(spark, lake, tmp_path):
    table = LogTable(lake.location("records"), LOG_SCHEMA)
    log = AppendableLog.create(spark, tmp_path / "a b+%20[1]{x,y}*#?")
    log.add(KafkaRecord(0, "first"))
    log.add()
    log.add(KafkaRecord(1, "second"))
    follow_to_the_end(lake, log, table)
    assert rows(table.read().select("kafka_value")) == [("first",), ("second",)]


def test_kafka_batch_is_cached_for_reuse_then_unpersisted(spark):
    batch_df = log_rows(spark, "value")
    with KafkaLog(spark, "broker.invalid:9092", "trips").opened(
        batch_df, reread=True
    ) as records_df:
        assert records_df.is_cached
    assert not batch_df.is_cached


def test_table_deduplication_sorts_in_multiple_tasks(spark, lake, dense, tmp_path):
    target = LogTable(lake.location("records"), LOG_SCHEMA)
    results = []
    duplicated_df = spark.read.parquet(dense).withColumn(
        "ingested_at", F.col("kafka_timestamp")
    )

    def deduplicate() -> None:
        results.append(copy_without_repeats(duplicated_df, target))

    assert (
        max_rows_sorted_per_task(spark, tmp_path / "events", deduplicate)
        < 1.2 * RECORDS
    )
    removed_counts_df = results[0].select("kafka_offset", "copies_removed")
    assert rows(removed_counts_df) == [(offset, 1) for offset in range(RECORDS)]
    stored_df = target.read().select("kafka_offset", F.octet_length("kafka_value"))
    assert rows(stored_df) == [(offset, VALUE_BYTES) for offset in range(RECORDS)]
