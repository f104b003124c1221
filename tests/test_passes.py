"""Tests for how many times jobs scan their data. All records, including malformed ones, are synthetic."""

from functools import partial

import pytest

from ridelake.cdc import bronze as change_bronze
from ridelake.cdc.source_tables import CUSTOMERS
from ridelake.plans import ledger, maintenance
from ridelake.storage.log_table import LogTable
from ridelake.storage.table import Table
from ridelake.storage.versions import CompactionPolicy, KeySpec, PartitionSpec
from ridelake.streaming import mirrors, trips
from ridelake.streaming.runner import await_streams
from ridelake.trips import bronze, gold, silver
from tests.support.compare import assert_same_rows, rows
from tests.support.records import (
    KafkaRecord,
    change,
    log_rows,
    make_records,
    make_trip_event,
)
from tests.support.traffic import count_input_rows, collect_task_metrics

NUM_RECORDS = 1_000


def get_folder_stats(table: LogTable) -> list[tuple]:
    return [
        (folder.spans, folder.rows, folder.newest_ms)
        for folder in table.current().folders
    ]


class TestLanding:
    @pytest.mark.parametrize("name", ["bronze_customers", "bronze_trips"])
    def test_ingested_records_are_not_read_back(self, spark, lake, log, tmp_path, name):
        streams = {
            "bronze_customers": lambda: await_streams(
                mirrors.into_bronze(lake, CUSTOMERS, log)
            ),
            "bronze_trips": lambda: await_streams(trips.into_bronze(lake, log)),
        }
        log.add(*make_records(["{}"] * NUM_RECORDS))
        # The source is scanned three times: to signal new records, compute their stats and write them.
        assert (
            count_input_rows(spark, tmp_path / "events", streams[name])
            == 3 * NUM_RECORDS
        )
        assert lake.table(name).read().count() == NUM_RECORDS

    def test_folder_stats_cover_only_stored_records(self, lake, log):
        first_batch = make_records(
            [None, change("c", 1, 70), "junk", change("c", None, 50), None], 10
        )
        log.add(*first_batch * 2, KafkaRecord(3, None, 1), KafkaRecord(8, "", 2))
        log.add()
        log.add(KafkaRecord(20, None))
        log.add(
            *first_batch,
            KafkaRecord(5, change("u", 1, None)),
            KafkaRecord(30, change("u", 1, 60)),
        )
        log.add(*first_batch)
        log.add(KafkaRecord(4, "junk", 1))
        await_streams(mirrors.into_bronze(lake, CUSTOMERS, log))
        assert get_folder_stats(change_bronze.bronze_table(lake, CUSTOMERS)) == [
            ({0: (11, 13), 2: (8, 8)}, 4, 70),
            ({0: (5, 30)}, 2, 60),
            ({1: (4, 4)}, 1, None),
        ]

    def test_only_filtering_steps_narrow_offset_ranges(self, lake, log):
        log.add(
            *make_records([make_trip_event(), None, "junk", make_trip_event()]) * 2,
            KafkaRecord(7, None, 1),
        )
        assert get_folder_stats(bronze.land(lake, log.read())) == [
            ({0: (0, 3), 1: (7, 7)}, 5, None)
        ]
        assert get_folder_stats(bronze.quarantine_rejects(lake, log.read())) == [
            ({0: (1, 2), 1: (7, 7)}, 3, None)
        ]


class TestLedger:
    @pytest.fixture
    def load(self, spark, lake, zones):
        def load_records(*records: KafkaRecord) -> None:
            bronze.land(lake, log_rows(spark, *records))
            silver.catch_up(lake, zones)
            gold.refresh(lake)

        return load_records

    def entries(self, lake, name: str) -> list[tuple]:
        entries_df = ledger.ledger_table(lake).read().filter(f"table_name = '{name}'")
        return rows(entries_df.drop("table_name", "rows_written", "versions"))

    def test_trips_in_new_date_partition_are_scanned_once(
        self, spark, lake, load, tmp_path
    ):
        load(*make_records(make_trip_event(VendorID=n) for n in range(NUM_RECORDS)))
        assert (
            count_input_rows(spark, tmp_path / "events", partial(ledger.record, lake))
            < 1.1 * NUM_RECORDS
        )
        assert self.entries(lake, "silver_trips") == [
            (1, NUM_RECORDS, NUM_RECORDS, 0, 0, NUM_RECORDS)
        ]
        assert self.entries(lake, "gold_trips") == [(1, NUM_RECORDS, 1, 0, 0, 1)]

    def test_counts_reflect_empty_runs_null_keys_duplicates_and_rollbacks(
        self, lake, load
    ):
        null_key_trip = make_trip_event(VendorID=None, PULocationID=None)
        ledger.record(lake)
        load(
            *make_records([make_trip_event(), make_trip_event(), null_key_trip, None])
            * 2
        )
        ledger.record(lake)
        load(*make_records([null_key_trip, make_trip_event("2025-03-11T09:00:00")], 10))
        ledger.record(lake)
        ledger.record(lake)
        silver.silver_table(lake).rollback(1)
        gold.refresh(lake)
        ledger.record(lake)
        assert self.entries(lake, "silver_trips") == [
            (1, 0, 0, 0, 0, 0),
            (2, 4, 2, 0, 0, 2),
            (3, 2, 1, 1, 0, 3),
            (4, 0, 0, 0, 0, 3),
            (5, 0, 0, 1, 1, 2),
        ]
        assert self.entries(lake, "gold_trips") == [
            (1, 0, 0, 0, 0, 0),
            (2, 2, 2, 0, 0, 2),
            (3, 2, 1, 1, 0, 3),
            (4, 0, 0, 0, 0, 3),
            (5, 1, 0, 1, 1, 2),
        ]

    def test_keys_in_new_partition_are_not_looked_up_in_existing_rows(
        self, spark, lake, tmp_path
    ):
        partition_by_sign = PartitionSpec("part", "int(id >= 0)")
        table = Table(
            lake.location("keyed"), "id bigint, revision int", partition_by_sign
        )

        def upsert(start: int, end: int, revision: int):
            batch_df = spark.range(start, end).selectExpr(
                "id", f"{revision} AS revision"
            )
            return table.upsert(
                table.ensure(),
                batch_df,
                KeySpec(["id"], "revision"),
                CompactionPolicy(10),
            )

        before_df, after_df = table.changed(
            upsert(-10, 0, 1), upsert(-1, NUM_RECORDS, 2)
        )
        assert (
            count_input_rows(spark, tmp_path / "events", after_df.collect)
            < 1.1 * NUM_RECORDS
        )
        assert rows(before_df) == [(-1, 1)]
        assert rows(after_df) == [(n, 2) for n in range(-1, NUM_RECORDS)]


class TestCleaning:
    @pytest.fixture
    def target(self, lake) -> LogTable:
        return change_bronze.bronze_table(lake, CUSTOMERS)

    @pytest.fixture
    def inflate(self, spark, tmp_path):
        def make_duplicated_df(*records: KafkaRecord):
            bronze_df = change_bronze.to_bronze(log_rows(spark, *records))
            path = tmp_path / "export"
            duplicated_df = bronze_df.selectExpr(
                "*", "explode(array(8, 7)) AS landed_in", "'x' AS remark"
            )
            timestamped_df = duplicated_df.selectExpr(
                "*", "timestamp_seconds(landed_in) AS ingested_at"
            )
            timestamped_df.write.parquet(str(path))
            return spark.read.parquet(str(path))

        return make_duplicated_df

    def test_deduplicated_rows_are_written_once_and_not_read_back(
        self, spark, target, inflate, tmp_path
    ):
        duplicated_df = inflate(
            *make_records(change("c", n) for n in range(NUM_RECORDS))
        )
        deduplicate = partial(change_bronze.copy_without_repeats, duplicated_df, target)
        task_metrics = collect_task_metrics(spark, tmp_path / "events", deduplicate)
        assert (
            sum(task["Output Metrics"]["Records Written"] for task in task_metrics)
            == NUM_RECORDS
        )
        assert (
            sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
            == 2 * duplicated_df.count()
        )

    def test_extra_columns_are_returned_but_excluded_from_table(
        self, spark, lake, target, inflate
    ):
        duplicated_df = inflate(
            *make_records(["junk", change("c", None, 5), None]) * 2,
            KafkaRecord(9, "", 1),
        )
        columns = target.read().columns
        deduped_df = change_bronze.copy_without_repeats(duplicated_df, target)
        assert_same_rows(
            deduped_df.select(*duplicated_df.columns),
            duplicated_df.filter("landed_in = 7").distinct(),
        )
        assert rows(deduped_df.select("kafka_offset", "copies_removed")) == [
            (0, 3),
            (1, 3),
            (9, 1),
        ]
        assert get_folder_stats(target) == [({0: (0, 1), 1: (9, 9)}, 3, 5)]
        assert target.read().columns == columns
        assert rows(target.read().select("landed_in")) == [(1,)] * 3

        change_bronze.land(lake, CUSTOMERS, log_rows(spark, KafkaRecord(3, "junk")))
        maintenance.compact(target)
        assert spark.read.parquet(*target.read().inputFiles()).columns == columns

    def test_empty_input_creates_no_table_version(self, target, inflate):
        empty_df = inflate(KafkaRecord(0, None))
        deduped_df = change_bronze.copy_without_repeats(empty_df, target)
        assert deduped_df.isEmpty() and set(deduped_df.columns) == {
            *empty_df.columns,
            "copies_removed",
        }
        assert target.current().number == 0
