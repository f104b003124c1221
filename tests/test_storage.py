import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ridelake.operators.keyed import top_row_per_key
from ridelake.storage.files import Journal, WriteConflictError
from ridelake.storage.lake import Lake, LakeLockedError
from ridelake.storage.log_table import LogTable
from ridelake.storage.table import Table
from ridelake.storage.versions import PartitionSpec, Progress
from tests.support.compare import make_dataframe, rows
from tests.support.records import KafkaRecord, log_rows


@pytest.fixture
def table(lake) -> Table:
    partition_spec = PartitionSpec("tens", "key div 10")
    return Table(lake.location("numbers"), "key bigint, value bigint", partition_spec)


@pytest.fixture
def numbers(spark):
    return lambda entries: make_dataframe(
        spark, key=list(entries), value=list(entries.values())
    )


def greatest_value(given, keys):
    return top_row_per_key(given, keys, F.col("value"))


def get_partition_paths(version) -> dict:
    return {folder.partition: folder.path for folder in version.folders}


def test_declared_table_reads_as_empty_until_created(table, lake):
    assert (table.read().columns, rows(table.read())) == (["key", "value"], [])
    assert lake.table_names() == []
    with pytest.raises(FileNotFoundError):
        lake.table("numbers").read()
    assert table.ensure() == table.ensure() == lake.table("numbers").current()
    assert lake.table_names() == ["numbers"]


def test_merge_rewrites_only_affected_partitions(table, numbers):
    v1 = table.merge(
        table.ensure(), numbers({1: 5, 2: 5, 11: 5}), ["key"], greatest_value
    )
    v2 = table.merge(v1, numbers({1: 9, 2: 0, 21: 1}), ["key"], greatest_value)
    assert rows(table.read()) == [(1, 9), (2, 5), (11, 5), (21, 1)]
    assert get_partition_paths(v2)["1"] == get_partition_paths(v1)["1"]
    assert table.partitions_changed(v1.number, v2) == {"0", "2"}
    assert [version.operation for version in table.history()] == [
        "create",
        "merge",
        "merge",
    ]


def test_reads_are_snapshot_isolated(table, numbers):
    v1 = table.append(table.ensure(), numbers({1: 1}))
    snapshot_df = table.read()
    table.replace(v1, numbers({2: 2}))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, 1)], [(2, 2)])


def test_replace_partitions_can_clear_a_partition(table, numbers):
    v1 = table.append(table.ensure(), numbers({1: 1, 11: 1, 21: 1}))
    table.replace_partitions(v1, numbers({2: 2}), partitions=["1"])
    assert rows(table.read()) == [(2, 2), (21, 1)]


def test_insert_missing_skips_existing_keys_with_null_safe_equality(table, numbers):
    v1 = table.append(table.ensure(), numbers({1: 1, None: 1}))
    v2 = table.insert_missing(v1, numbers({1: 2, None: 2, 3: 2, 11: 2}), ["key"])
    assert rows(table.read()) == [(None, 1), (1, 1), (3, 2), (11, 2)]
    assert set(v1.folders) < set(v2.folders)
    assert table.insert_missing(v2, numbers({3: 9}), ["key"]) == v2


def test_failed_write_is_not_committed(table, numbers):
    v1 = table.append(table.ensure(), numbers({1: 1}))
    failing_df = numbers({2: 2}).withColumn(
        "value", F.raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(v1, failing_df, progress=Progress(1, {0: 5}))
    assert table.current() == v1
    assert rows(table.read()) == [(1, 1)]


def test_write_from_stale_version_raises_conflict(table, numbers):
    base_version = table.ensure()
    table.append(base_version, numbers({1: 1}))
    with pytest.raises(WriteConflictError):
        table.append(base_version, numbers({2: 2}))
    assert rows(table.read()) == [(1, 1)]


def test_ensure_tolerates_concurrent_table_creation(table, lake, monkeypatch):
    def simulate_concurrent_create() -> bool:
        Table(table.location, "key bigint").ensure()
        return False

    monkeypatch.setattr(table, "exists", simulate_concurrent_create)
    assert table.ensure() == lake.table("numbers").current()


def test_rollback_restores_rows_columns_and_progress(table, numbers):
    v1 = table.append(table.ensure(), numbers({1: 1}), progress=Progress(3, {0: 2**40}))
    v2 = table.append(v1, numbers({2: 2}), progress=Progress(4, {0: 2**41}))
    evolved_version = table.add_columns(v2, [StructField("note", StringType())])
    assert (
        table.add_columns(evolved_version, [StructField("note", StringType())])
        == evolved_version
    )
    assert rows(table.read()) == [(1, 1, None), (2, 2, None)]

    table.rollback(v1.number)
    assert (rows(table.read()), table.current().progress) == (
        [(1, 1)],
        Progress(3, {0: 2**40}),
    )
    table.rollback(evolved_version.number)
    assert len(rows(table.read())) == 2
    with pytest.raises(ValueError, match="not 99"):
        table.rollback(99)


def test_journal_length_matches_entries_written(lake):
    journal = Journal(lake.root / "journal")
    for number in range(20):
        assert len(journal) == number
        journal.write(number, {"text": "é"})
    assert journal.read(19) == {"text": "é"}


def test_lake_lock_is_exclusive_and_released_on_exit(lake):
    with lake.exclusive(), pytest.raises(LakeLockedError), lake.exclusive():
        pass
    with pytest.raises(KeyError), lake.exclusive():
        raise KeyError
    with lake.exclusive():
        pass


def test_lock_can_be_acquired_after_lease_expires(lake):
    with lake.exclusive(lease=timedelta(0)), lake.exclusive():
        pass


def test_active_run_holds_lock_beyond_initial_lease(spark, lake):
    with lake.exclusive(lease=timedelta(seconds=2)):
        time.sleep(3)
        with pytest.raises(LakeLockedError), Lake(spark, lake.root.path).exclusive():
            pass


def test_commit_fails_after_lock_is_lost(spark, lake, table, numbers):
    with lake.exclusive(lease=timedelta(0)):
        base_version = table.append(table.ensure(), numbers({1: 1}))
        with Lake(spark, lake.root.path).exclusive(), pytest.raises(
            LakeLockedError, match="taken over"
        ):
            table.append(base_version, numbers({2: 2}))
    assert rows(table.read()) == [(1, 1)]


class TestLogTable:
    @pytest.fixture
    def ledger(self, lake) -> LogTable:
        return LogTable(
            lake.location("ledger"), "kafka_partition int, kafka_offset bigint"
        )

    @pytest.fixture
    def land(self, spark, ledger):
        def ingest_positions(*positions):
            records = (
                KafkaRecord(offset, "", partition) for partition, offset in positions
            )
            return ledger.land(log_rows(spark, *records))

        return ingest_positions

    def test_ingestion_deduplicates_out_of_order_records(self, ledger, land):
        land((0, 5), (0, 5), (0, 9))
        land((0, 9), (0, 7), (1, 5))
        latest_version = land((0, 1), (0, 7))
        assert rows(ledger.records()) == [(0, 1), (0, 5), (0, 7), (0, 9), (1, 5)]
        assert land((0, 5), (1, 5)) == land() == latest_version
        assert ledger.read().filter("ingested_at IS NULL").isEmpty()

    def test_empty_first_batch_adds_no_version(self, land):
        assert land().operation == "create"

    def test_increment_reads_only_new_folders(self, ledger, land):
        land((0, 1), (1, 8))
        first_increment = ledger.increment(Progress())
        _, new_folder = land((0, 2), (2, 3)).folders
        second_increment = ledger.increment(first_increment.progress)
        assert {
            Path(file).parent.name for file in second_increment.rows.inputFiles()
        } == {Path(new_folder.path).name}
        assert second_increment.progress.marks == {0: 2, 1: 8, 2: 3}
        assert ledger.increment(second_increment.progress) is None

    def test_increment_includes_late_record_below_high_water_mark(self, ledger, land):
        land((0, 9))
        progress = ledger.increment(Progress()).progress
        land((0, 4))
        late_increment = ledger.increment(progress)
        assert rows(late_increment.rows.select("kafka_offset")) == [(4,)]
        assert late_increment.progress.marks == {0: 9}

    def test_increment_stops_at_end_offsets(self, ledger, land):
        land((0, 1), (0, 2), (1, 1), (2, 1))
        first_increment = ledger.increment(Progress(), up_to={0: 1, 1: 500, 31: 4})
        second_increment = ledger.increment(first_increment.progress)
        assert first_increment.progress.marks == {0: 1, 1: 1}
        assert rows(first_increment.rows.select("kafka_partition", "kafka_offset")) == [
            (0, 1),
            (1, 1),
        ]
        assert rows(
            second_increment.rows.select("kafka_partition", "kafka_offset")
        ) == [(0, 2), (2, 1)]
