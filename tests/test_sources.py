import json
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.cdc.evolution import declared_columns
from ridelake.logs.audits import moved_keys
from ridelake.session import shared_folder, task_count
from ridelake.sources.inputs import (
    DATABASE_CONNECTIONS,
    count_source_rows,
    read_extracts,
    read_zones,
)
from ridelake.sources.logs import (
    FileLog,
    KafkaLog,
    from_kafka_columns,
    open_log,
    spread,
)
from ridelake.sources.offsets import FULL_OFFSET_RANGE, OffsetRange
from ridelake.trips.cleaning import with_zone_names
from ridelake.trips.events import FIELDS
from ridelake.trips.publish import publish_file
from ridelake.trips.queries import publish_events
from tests.support.compare import make_dataframe, explain_plan, records, rows
from tests.support.records import KafkaRecord, log_rows, utc


def test_offset_range_parses_kafka_offset_json():
    assert (
        OffsetRange.parse()
        == OffsetRange.parse('{"0": -2}', '{"0": -1}')
        == FULL_OFFSET_RANGE
    )
    assert OffsetRange.parse('{"topic": {"0": 5}}', '{"1": 9}') == OffsetRange(
        {0: 5}, {1: 9}
    )


@pytest.mark.parametrize("start", ["latest", "5", "[1]", '{"0": "x"}', '{"0": -1}'])
def test_offset_range_rejects_invalid_start(start):
    with pytest.raises(ValueError):
        OffsetRange.parse(start)


def test_offset_range_includes_start_and_excludes_end(log):
    log.add(
        *(
            KafkaRecord(2**32 + n, "", partition)
            for partition in (0, 1)
            for n in range(3)
        )
    )
    range_df = log.read(OffsetRange({0: 2**32 + 1}, {0: 2**32 + 2}))
    positions = rows(range_df.selectExpr("kafka_partition", f"kafka_offset - {2**32}"))
    assert positions == [(0, 1), (1, 0), (1, 1), (1, 2)]
    assert f"GreaterThanOrEqual(kafka_offset,{2**32 + 1})" in explain_plan(range_df)


def test_check_rejects_table_without_log_schema(spark, awkward):
    FileLog(spark, f"{awkward}/trip_log.parquet").check()
    with pytest.raises(ValueError, match="kafka_value"):
        FileLog(spark, f"{awkward}/zone_lookup.parquet").check()


def test_log_is_repartitioned_only_when_it_has_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    multi_split_df, single_split_df = (
        spark.range(0, 99, 1, splits).toDF("kafka_offset") for splits in (cores, 1)
    )
    assert spread(multi_split_df) is multi_split_df
    assert task_count(spread(single_split_df)) == min(cores, 8)


def test_duplicate_records_are_repartitioned_evenly(spark):
    duplicates_df = spark.range(0, 800, 1, 1).selectExpr("7 AS kafka_offset")
    partition_sizes = [
        count
        for _, count in rows(
            spread(duplicates_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) <= math.ceil(800 / task_count(spread(duplicates_df)))


def test_kafka_options(spark):
    log = open_log(spark, "kafka://a:9092,b:9092/rides?partitions=2")
    assert log == KafkaLog(spark, "a:9092,b:9092", "rides", partitions=2)
    batch_options = log.batch_options(OffsetRange({1: 7}, {0: 9}))
    assert json.loads(batch_options["startingOffsets"]) == {"rides": {"0": -2, "1": 7}}
    assert json.loads(batch_options["endingOffsets"]) == {"rides": {"0": 9, "1": -1}}
    assert log.stream_options().items() >= {
        ("kafka.bootstrap.servers", "a:9092,b:9092"),
        ("subscribe", "rides"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "50000"),
    }


def test_kafka_client_settings_are_parsed_from_url(spark):
    log = open_log(spark, "kafka://a:9093/rides?kafka.security.protocol=SSL")
    assert log.stream_options()["kafka.security.protocol"] == "SSL"
    assert "SSL" not in repr(log)


@pytest.mark.parametrize(
    ("ids", "bounds"), [((-5, 2**40), (-5, 2**40)), ((None, None), (0, 0))]
)
def test_jdbc_read_is_partitioned_by_id_range(ids, bounds):
    session = Mock(**{"read.jdbc.return_value.first.return_value": ids})
    url = "jdbc:test:rides"
    dict(read_extracts(session, url, ["drivers"]))
    mock_jdbc = session.read.option.return_value.jdbc
    mock_jdbc.assert_called_once_with(
        url, "drivers", "id", *bounds, DATABASE_CONNECTIONS
    )


def test_row_count_is_pushed_down_to_database():
    session, url = Mock(), "jdbc:test:rides"
    count_source_rows(read_extracts(session, url), "drivers")
    session.read.jdbc.assert_called_once_with(
        url, "(SELECT count(*) AS n FROM drivers) answer"
    )


def test_batch_options_discover_partitions_via_admin_client():
    session = Mock()
    create_client = getattr(
        session._jvm, "org.apache.kafka.clients.admin.AdminClient"
    ).create
    topics_future = (
        create_client.return_value.describeTopics.return_value.allTopicNames.return_value
    )
    topics_future.get.return_value = {
        "rides": Mock(**{"partitions.return_value": range(3)})
    }
    options = open_log(session, "kafka://a:9092/rides").batch_options(
        OffsetRange({1: 7})
    )
    assert json.loads(options["startingOffsets"]) == {
        "rides": {"0": -2, "1": 7, "2": -2}
    }
    create_client.assert_called_once_with({"bootstrap.servers": "a:9092"})
    create_client.return_value.close.assert_called_once()


def test_zone_lookup_borough_column_is_optional(spark, tmp_path):
    pq.write_table(
        pa.table({"LocationID": [1], "Zone": ["Docks"]}), tmp_path / "zones.parquet"
    )
    assert rows(read_zones(spark, str(tmp_path / "zones.parquet"))) == [(1, "Docks")]


def test_multi_partition_keys_report_offset_range_per_partition(spark):
    key_positions = [
        ("a", 0, 1),
        ("a", 0, 4),
        ("a", 2, 9),
        ("b", 1, 1),
        (None, 0, 2),
        (None, 1, 2),
    ]
    log_df = log_rows(
        spark,
        *(
            KafkaRecord(n, "", partition, kafka_key=key)
            for key, partition, n in key_positions
        ),
    )
    audit_df = moved_keys(log_df.withColumn("log_name", F.lit("log"))).drop(
        "first_sent", "last_sent"
    )
    assert rows(audit_df) == [("log", "a", 0, 1, 4, 2), ("log", "a", 2, 9, 9, 2)]


def test_declared_columns_report_encoding_change(spark):
    def make_event_with_schema(ts_ms: int, **rating_schema: str) -> str:
        after_schema = {
            "field": "after",
            "fields": [{"field": "rating", **rating_schema}],
        }
        return json.dumps(
            {"schema": {"fields": [after_schema]}, "payload": {"ts_ms": ts_ms}}
        )

    decimal_events = (
        make_event_with_schema(ts_ms, type="bytes", name="Decimal") for ts_ms in (1, 2)
    )
    log_df = log_rows(spark, *decimal_events, make_event_with_schema(3, type="double"))
    assert rows(
        declared_columns(log_df.withColumn("source_table", F.lit("drivers")))
    ) == [
        ("drivers", "rating", "bytes", "Decimal", 1, 2, False),
        ("drivers", "rating", "double", None, 3, 3, True),
    ]


def test_kafka_columns_are_mapped_to_log_schema(spark, log):
    sent_at = utc("2025-03-03T00:00:00")
    raw_df = make_dataframe(
        spark,
        key=[b"7"],
        value=["é".encode()],
        topic=["t"],
        offset=[5],
        timestamp=[sent_at],
    )
    log.add(KafkaRecord(5, "é", 2, sent_at, "7", "t"))
    assert records(
        from_kafka_columns(raw_df.selectExpr("*", "2 AS partition"))
    ) == records(log.read())


def test_zone_lookup_is_broadcast_only_if_small(spark, tmp_path, nothing_is_small):
    path = str(tmp_path / "zones.parquet")
    pq.write_table(
        pa.table({"LocationID": [1], "Borough": ["North"], "Zone": ["Docks"]}), path
    )
    trips_df = make_dataframe(spark, location_id=[1])
    broadcast_join_df = trips_df.join(read_zones(spark, path), "location_id")
    shuffle_join_df = trips_df.join(
        read_zones(spark, path, broadcast_bytes=10), "location_id"
    )
    assert rows(broadcast_join_df) == rows(shuffle_join_df) == [(1, "Docks", "North")]
    assert "Broadcast" in explain_plan(broadcast_join_df)
    assert "Broadcast" not in explain_plan(shuffle_join_df)


def test_large_zone_lookup_distributes_skewed_join_key(
    spark, tmp_path, nothing_is_small, many_tasks
):
    path = str(tmp_path / "zones.parquet")
    pq.write_table(pa.table({"LocationID": [1, 2], "Zone": ["Docks", "Hill"]}), path)
    trips_df = spark.range(600).selectExpr(
        "id AS vendor_id",
        "1 AS pu_location_id",
        "nullif(id % 3 + 1, 1) AS do_location_id",
    )
    zones_df = read_zones(spark, path, broadcast_bytes=10)
    enriched_df = with_zone_names(trips_df, zones_df).select(
        "vendor_id", "pickup_zone", "dropoff_zone"
    )
    assert rows(enriched_df) == [
        (n, "Docks", "Hill" if n % 3 == 1 else None) for n in range(600)
    ]
    partition_ids_df = with_zone_names(trips_df, zones_df, ["pickup"]).select(
        F.spark_partition_id(), "pickup_zone"
    )
    assert len(set(rows(partition_ids_df))) > 4


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


def as_event(row: dict) -> dict:
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {field.name: to_json_value(row[field.name.lower()]) for field in FIELDS}


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_published_events_round_trip_to_source_rows(spark, request, tables, many_tasks):
    data_dir = request.getfixturevalue(tables)
    published = records(publish_events(spark, data_dir))
    events = [json.loads(row["kafka_value"]) for row in published]
    expected = map(
        as_event, records(pq.read_table(Path(data_dir, "trip_records.parquet")))
    )
    assert sorted(map(json.dumps, events)) == sorted(map(json.dumps, expected))
    for row, event in zip(published, events):
        assert row["kafka_key"] == (
            None if event["VendorID"] is None else str(event["VendorID"])
        )
        assert row["pickup_text"] == event["tpep_pickup_datetime"]
        assert row["dropoff_text"] == event["tpep_dropoff_datetime"]
        assert row["pu_location_id"] == event["PULocationID"]
        assert row["do_location_id"] == event["DOLocationID"]
        assert row["total_amount"] == event["total_amount"]


def test_publish_partitions_by_key_and_assigns_contiguous_offsets(
    log, awkward, many_tasks
):
    for _ in range(2):
        publish_file(f"{awkward}/trip_records.parquet", log)
    published = rows(log.read().select("kafka_partition", "kafka_offset", "kafka_key"))
    assert len(published) == 600
    assert len({(key, partition) for partition, _, key in published}) == len(
        {row[2] for row in published}
    )
    for partition in {partition for partition, _, _ in published}:
        offsets = [
            offset
            for record_partition, offset, _ in published
            if record_partition == partition
        ]
        assert offsets == list(range(len(offsets)))
