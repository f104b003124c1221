"""Tests for pipeline stage ordering, failure handling, and table maintenance between runs."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from ridelake.cdc import bronze as change_bronze
from ridelake.cdc.source_tables import CUSTOMERS
from ridelake.health.measure import (
    DriftDetected,
    alerts_table,
    compute_health_metrics,
    health_table,
    record_run,
)
from ridelake.plain_sql import load_statement
from ridelake.plans import inventory, maintenance
from ridelake.plans.full_run import (
    LOADED_TABLES,
    Retries,
    RunFailedError,
    build_load_phases,
    run_lake,
    run_phases,
)
from ridelake.plans.ledger import ledger_table
from ridelake.sources.inputs import LOG_NAMES, InputFolder
from ridelake.sources.logs import FileLog
from ridelake.storage.lake import Lake, LakeLockedError
from ridelake.storage.table import Table
from ridelake.trips import bronze, gold, silver
from tests.support.compare import assert_same_rows, explain_plan, rows, run_sql
from tests.support.records import (
    AppendableLog,
    KafkaRecord,
    change,
    log_rows,
    make_records,
    make_trip_event,
    utc,
)

NO_DELAY_RETRIES = Retries(delay_seconds=0)
RUN_TIME = utc("2025-03-31T00:00:00")


@pytest.fixture
def inputs(spark, awkward) -> InputFolder:
    return InputFolder(spark, awkward)


def test_retries_stage_twice_before_skipping_downstream_stages(lake):
    calls = []

    def run_stage(name: str, num_failures: int = 0):
        calls.append(name)
        if calls.count(name) <= num_failures:
            raise OSError(f"{name} is down.")

    phases = [
        {"flaky": partial(run_stage, "flaky", 2)},
        {
            "broken": partial(run_stage, "broken", 99),
            "sibling": partial(run_stage, "sibling"),
        },
        {"dependant": partial(run_stage, "dependant")},
    ]
    report = run_phases(lake, phases, NO_DELAY_RETRIES)
    assert calls[:3] == ["flaky"] * 3
    assert sorted(calls[3:]) == ["broken"] * 3 + ["sibling"]
    assert (report.done, list(report.failed)) == (["flaky", "sibling"], ["broken"])
    with pytest.raises(
        RunFailedError, match="broken is down. Stages skipped: dependant"
    ):
        report.raise_on_failure()


def test_lake_lock_prevents_concurrent_runs(lake):
    with lake.exclusive(), pytest.raises(LakeLockedError):
        run_phases(lake, [{"stage": pytest.fail}])


def test_unreadable_log_fails_run_before_loading(spark, lake, inputs, tmp_path):
    logs = {**inputs.logs(), "driver_log": FileLog(spark, str(tmp_path / "missing"))}
    report = run_lake(
        lake, logs, inputs.zones(), inputs.extracts(), RUN_TIME, NO_DELAY_RETRIES
    )
    assert (list(report.failed), len(report.skipped)) == (["check_driver_log"], 8)
    assert lake.table_names() == []


def test_drift_fails_final_stage_and_run_without_new_data_merges_nothing(lake, inputs):
    def run_pipeline(run_time):
        report = run_lake(
            lake,
            inputs.logs(),
            inputs.zones(),
            inputs.extracts(),
            run_time,
            NO_DELAY_RETRIES,
        )
        assert not report.succeeded
        assert isinstance(report.failed.pop("validate"), DriftDetected)
        assert not report.failed
        return {name: lake.table(name).current() for name in lake.table_names()}

    first_snapshots = run_pipeline(RUN_TIME)
    layers = [
        name.split("_")[0]
        for name in sorted(
            first_snapshots, key=lambda n: first_snapshots[n].committed_at
        )
    ]
    assert layers == ["bronze"] * 3 + ["silver"] * 3 + ["gold", "health", "alerts"]
    second_snapshots = run_pipeline(utc("2025-03-31T00:15:00"))
    assert {
        name
        for name in first_snapshots
        if first_snapshots[name] != second_snapshots[name]
    } == {"health", "alerts"}
    alerts_df = alerts_table(lake).read().select("silence_alert", "drift_alert")
    assert rows(alerts_df) == [(None, "DATA DRIFT"), ("SOURCE DOWN", "DATA DRIFT")]


def test_health_stage_retry_is_idempotent(lake, inputs):
    for _ in range(2):
        record_run(lake, inputs.extracts(), RUN_TIME)
    assert health_table(lake).read().count() == alerts_table(lake).read().count() == 1


def test_rerun_with_same_run_time_uses_latest_metrics(spark, lake):
    def record_row_count_delta(source_row_count: int) -> int:
        extracts = {"customers": spark.range(source_row_count)}
        return record_run(lake, extracts, RUN_TIME).first().silver_pg_delta

    assert [
        record_row_count_delta(0),
        record_row_count_delta(3),
        record_row_count_delta(0),
    ] == [0, -3, 0]
    assert rows(alerts_table(lake).read().select("drift_alert")) == [(None,)]


def test_health_metrics_scan_only_bronze_folders_with_new_events(spark, lake):
    for offset, ts_ms in enumerate([1_000, 9_000, None]):
        log_df = log_rows(spark, KafkaRecord(offset, change("u", 1, ts_ms)))
        change_bronze.land(lake, CUSTOMERS, log_df)
    metrics_df = compute_health_metrics(
        lake, {"customers": spark.range(0)}, 5_000, utc("1970-01-01T00:00:10")
    )
    assert (
        "GreaterThan(ts_ms,5000)" in explain_plan(metrics_df)
        and len(metrics_df.inputFiles()) == 1
    )
    assert rows(
        metrics_df.select("events_u", "bronze_row_count", "processing_lag_seconds")
    ) == [(1, 3, 1)]


def test_no_data_loss_after_late_arriving_files_or_bronze_rollback(
    spark, lake, zones, tmp_path
):
    logs = {name: AppendableLog.create(spark, tmp_path / name) for name in LOG_NAMES}
    extracts = dict.fromkeys(["customers", "drivers"], spark.range(10))

    def run_pipeline(offsets: range) -> list[int]:
        for name, log in logs.items():
            make_event = (
                (lambda n: make_trip_event(VendorID=n))
                if name == "trip_log"
                else partial(change, "c")
            )
            log.add(*(KafkaRecord(offset, make_event(offset)) for offset in offsets))
        run_lake(
            lake, logs, zones, extracts, RUN_TIME, NO_DELAY_RETRIES
        ).raise_on_failure(DriftDetected)
        return [
            count for _, count in rows(inventory.row_counts(lake, LOADED_TABLES[:6]))
        ]

    assert (run_pipeline(range(5, 10)), run_pipeline(range(5))) == ([5] * 6, [10] * 6)
    for name in LOADED_TABLES[:3]:
        lake.table(name).rollback(1)
    assert run_pipeline(range(0)) == [10] * 6


def test_ledger_records_row_counts_per_run(spark, lake, zones, tmp_path):
    logs = {name: AppendableLog.create(spark, tmp_path / name) for name in LOG_NAMES}
    logs["driver_log"].add()
    batches = [
        (
            [change("c", 1), change("c", 2)],
            [make_trip_event(), make_trip_event("2025-03-10T09:00:00")],
        ),
        (
            [change("u", 1, 2), change("d", 2, 2), None, change("c", 3), "junk"],
            [
                make_trip_event(),
                make_trip_event("2025-03-11T09:00:00"),
                make_trip_event(fare_amount=-1),
            ],
        ),
    ]
    for batch_index, (changes, trips) in enumerate(batches):
        logs["customer_log"].add(*make_records(changes, 10 * batch_index) * 2)
        logs["trip_log"].add(*make_records(trips, 10 * batch_index))
        run_phases(
            lake, build_load_phases(lake, logs, zones, True), NO_DELAY_RETRIES
        ).raise_on_failure()
    ledger_df = (
        ledger_table(lake)
        .read()
        .filter("input_rows > 0")
        .drop("rows_written", "versions")
    )
    assert rows(ledger_df) == [
        (1, "bronze_customers", 2, 2, 0, 0, 2),
        (1, "bronze_trips", 2, 2, 0, 0, 2),
        (1, "gold_trips", 2, 2, 0, 0, 2),
        (1, "silver_customers", 2, 2, 0, 0, 2),
        (1, "silver_trips", 2, 2, 0, 0, 2),
        (2, "bronze_customers", 5, 4, 0, 0, 6),
        (2, "bronze_trips", 3, 3, 0, 0, 5),
        (2, "gold_trips", 2, 1, 1, 0, 3),
        (2, "silver_customers", 4, 1, 1, 1, 2),
        (2, "silver_trips", 3, 1, 1, 0, 3),
    ]


def test_row_counts_include_empty_and_missing_tables(spark, lake):
    bronze.land(lake, log_rows(spark, make_trip_event(), None))
    silver.silver_table(lake).ensure()
    counts_df = inventory.row_counts(
        lake, ["bronze_trips", "silver_trips", "gold_trips"]
    )
    assert dict(rows(counts_df)) == {
        "bronze_trips": 2,
        "silver_trips": 0,
        "gold_trips": 0,
    }


class TestMaintenance:
    @pytest.fixture
    def load(self, spark, lake, zones, awkward):
        trip_log = pq.read_table(f"{awkward}/trip_log.parquet")

        def load_rows(start: int, end: int | None, into: Lake = lake):
            bronze.land(into, spark.createDataFrame(trip_log[start:end]))
            silver.catch_up(into, zones)
            gold.refresh(into)

        return load_rows

    def test_removing_unused_folders_preserves_rows_recent_rollbacks_and_later_runs(
        self, spark, lake, load, awkward, tmp_path
    ):
        for start in range(0, 800, 200):
            load(start, start + 200)
        tables_before = {
            name: inventory.read_table(lake, name).toArrow()
            for name in lake.table_names()
        }
        silver_v3 = inventory.read_table(lake, "silver_trips", 3).toArrow()

        results = {
            result.table_name: result
            for result in maintenance.maintain(lake, keep_versions=2)
        }
        bronze_trips = results["bronze_trips"]
        assert (bronze_trips.folders_before, bronze_trips.folders_after) == (4, 1)
        assert bronze_trips.files_before >= 4 and bronze_trips.files_after == 1
        assert results["silver_trips"].versions_expired == 3
        assert results["silver_trips"].unused_folders
        verification_df = maintenance.verify(lake, [results["silver_trips"]])
        assert rows(
            verification_df.select("rows_after", "rows_intact", "rollback_rows")
        ) == [(tables_before["silver_trips"].num_rows, True, silver_v3.num_rows)]
        mismatch_df = maintenance.verify(
            lake, [results["silver_trips"]._replace(version_before=3)]
        )
        assert rows(mismatch_df.select("rows_intact")) == [(False,)]

        unused_folders = {
            folder for result in results.values() for folder in result.unused_folders
        }
        cleaned_lake = Lake(spark, str(tmp_path / "cleaned"))
        shutil.copytree(
            lake.root.path,
            cleaned_lake.root.path,
            ignore=lambda folder, names: [
                name for name in names if f"{folder}/{name}" in unused_folders
            ],
        )
        for name, expected in tables_before.items():
            assert_same_rows(inventory.read_table(cleaned_lake, name), expected)
            assert cleaned_lake.table(name).unused_folders() == []
        with pytest.raises(ValueError, match="keeps versions 3 to"):
            cleaned_lake.table("silver_trips").rollback(2)
        cleaned_lake.table("silver_trips").rollback(3)
        assert_same_rows(inventory.read_table(cleaned_lake, "silver_trips"), silver_v3)

        load(700, None, into=cleaned_lake)
        bronze_trips = bronze.bronze_table(cleaned_lake).records()
        assert_same_rows(bronze_trips, run_sql(load_statement("trip_bronze"), awkward))
        assert_same_rows(
            gold.gold_table(cleaned_lake).read(),
            run_sql(load_statement("trip_gold"), awkward),
        )

    def test_incremental_read_after_compaction_does_not_skip_or_duplicate_rows(
        self, spark, lake, zones
    ):
        table = bronze.land(lake, log_rows(spark, KafkaRecord(5, make_trip_event())))
        progress = silver.catch_up(lake, zones).progress
        bronze.land(
            lake,
            log_rows(
                spark,
                KafkaRecord(2, make_trip_event()),
                KafkaRecord(6, make_trip_event()),
            ),
        )
        maintenance.compact(table)
        assert rows(table.increment(progress).rows.select("kafka_offset")) == [
            (2,),
            (6,),
        ]

    def test_compacts_small_files_in_single_folder(self, spark, lake):
        table = Table(lake.location("numbers"), "id bigint")
        table.append(table.ensure(), spark.range(0, 500, 1, 50))
        (result,) = maintenance.maintain(lake)
        assert (result.files_before, result.files_after, table.read().count()) == (
            50,
            1,
            500,
        )

    def test_skips_large_folders_and_already_compacted_tables(self, spark, lake):
        for offset in range(2):
            table = bronze.land(
                lake, log_rows(spark, KafkaRecord(offset, make_trip_event()))
            )
        assert maintenance.compact(table, small_bytes=1).operation == "append"
        maintenance.maintain(lake, keep_versions=1)
        compacted_snapshot = table.current()
        maintenance.maintain(lake, keep_versions=1)
        assert table.current() == compacted_snapshot

    def test_in_progress_write_is_not_reported_as_unused(self, spark, lake):
        table = bronze.land(lake, log_rows(spark, make_trip_event()))
        (staged_folder,) = table.stage(table.current(), table.read())
        assert table.unused_folders() == []
        bronze.land(lake, log_rows(spark, KafkaRecord(1, make_trip_event())))
        assert table.unused_folders() == [f"{table.location.path}/{staged_folder.path}"]
