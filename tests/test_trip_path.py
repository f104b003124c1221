"""Test silver and gold across runs: validation, corrections, schema upgrades, backfills and failure recovery."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from ridelake.plain_sql import load_statement
from ridelake.storage.table import Table
from ridelake.trips import bronze, gold, quality, recovery, restatement, revenue, silver
from ridelake.trips.cleaning import (
    first_failed_rule,
    extract_clean_trips,
    cast_trip_fields,
    parse_typed_records,
)
from ridelake.trips.events import parse_events, read_trip_file
from tests.support.compare import assert_same_rows, make_dataframe, rows, run_sql
from tests.support.faults import stops_before_committing
from tests.support.records import KafkaRecord, log_rows, make_records, make_trip_event
from tests.support.traffic import count_shuffled_rows

NAN = float("nan")
NEXT_DAY = "2025-03-11T00:00:00"


@pytest.fixture
def run(spark, lake, zones):
    """Ingest records into bronze and merge them into silver."""

    def ingest_and_merge(*records):
        bronze.land(lake, log_rows(spark, *records))
        return silver.catch_up(lake, zones)

    return ingest_and_merge


def read_silver_rows(lake, *columns: str) -> list[tuple]:
    return rows(silver.silver_table(lake).read().select(*columns))


def test_trip_validation_boundary_values(spark):
    cases = [
        (make_trip_event(fare_amount=0, trip_distance=0.01, passenger_count=8.9), None),
        (
            make_trip_event(
                VendorID=None, PULocationID=None, dropoff="2025-03-10T08:00:00"
            ),
            None,
        ),
        (
            make_trip_event(pickup="2025-03-10T08:15:00.5", fare_amount=-1),
            "pickup_time",
        ),
        (make_trip_event(dropoff=None), "dropoff_time"),
        *(
            (make_trip_event(fare_amount=fare), "fare")
            for fare in (-0.01, NAN, "17.50", None)
        ),
        *(
            (make_trip_event(trip_distance=miles), "distance")
            for miles in (0, float("inf"))
        ),
        *(
            (make_trip_event(passenger_count=count), "passengers")
            for count in (0.9, 9, NAN, 2**32 + 1)
        ),
    ]
    typed_df = parse_typed_records(log_rows(spark, *(value for value, _ in cases)))
    validation_results = rows(typed_df.select("kafka_offset", first_failed_rule()))
    assert [reason for _, reason in validation_results] == [
        reason for _, reason in cases
    ]


def test_deduplication_prefers_lowest_partition_then_highest_offset_across_runs(
    run, lake
):
    run(KafkaRecord(5, make_trip_event(total_amount=1), 1))
    run(KafkaRecord(9, make_trip_event(total_amount=2), 2))
    assert read_silver_rows(lake, "total_amount") == [(1,)]
    run(
        KafkaRecord(6, make_trip_event(total_amount=3), 1),
        KafkaRecord(7, make_trip_event(fare_amount=-10, total_amount=-3), 1),
    )
    assert read_silver_rows(lake, "total_amount", "kafka_offset") == [(3, 6)]


def test_trip_with_null_key_columns_is_deduplicated(run, lake):
    for offset in (1, 2):
        run(KafkaRecord(offset, make_trip_event(VendorID=None, PULocationID=None)))
    assert read_silver_rows(lake, "vendor_id", "pickup_zone", "dropoff_zone") == [
        (None, None, "Docks")
    ]


def test_offsets_advance_past_invalid_rows_and_empty_run_is_noop(run, lake):
    merged_version = run(make_trip_event(fare_amount=-1), None, "junk")
    assert (merged_version.progress.marks, read_silver_rows(lake, "vendor_id")) == (
        {0: 2},
        [],
    )
    assert run() == merged_version


def test_quarantine_is_idempotent(spark, lake):
    log_df = log_rows(spark, make_trip_event(), make_trip_event(trip_distance=0), None)
    first_version = bronze.quarantine_rejects(lake, log_df).current()
    quarantine_table = bronze.quarantine_rejects(lake, log_df)
    assert quarantine_table.current() == first_version
    assert rows(quarantine_table.read().select("reason")) == [
        ("distance",),
        ("no_value",),
    ]


def test_restarted_runs_match_single_uninterrupted_run(spark, lake, zones, awkward):
    full_log = pq.read_table(f"{awkward}/trip_log.parquet")

    def run_pipeline(batch):
        bronze.land(lake, spark.createDataFrame(batch))
        silver.catch_up(lake, zones)
        gold.refresh(lake)

    batches = {
        "bronze": full_log[600:],
        "silver": full_log[:300],
        "gold": full_log[250:700],
    }
    for layer, batch in batches.items():
        with stops_before_committing(f"{layer}_trips"):
            run_pipeline(batch)
        run_pipeline(batch)
    bronze_df = bronze.bronze_table(lake).records()
    assert_same_rows(bronze_df, run_sql(load_statement("trip_bronze"), awkward))
    assert_same_rows(
        silver.silver_table(lake).read(),
        run_sql(load_statement("trip_silver"), awkward),
    )
    assert_same_rows(
        gold.gold_table(lake).read(), run_sql(load_statement("trip_gold"), awkward)
    )


def test_gold_rewrites_only_changed_partitions_and_drops_deleted_ones(run, lake):
    table = gold.gold_table(lake)
    one_day_version = run(KafkaRecord(0, make_trip_event(total_amount=5)))
    run(KafkaRecord(1, make_trip_event(NEXT_DAY, total_amount=6)))
    assert gold.refresh(lake) == {"2025-03-10", "2025-03-11"}
    two_day_version = table.current()
    assert (gold.refresh(lake), table.current()) == (set(), two_day_version)

    run(KafkaRecord(2, make_trip_event(NEXT_DAY, total_amount=7)))
    assert gold.refresh(lake) == {"2025-03-11"}
    (unchanged_folder,) = set(two_day_version.folders) & set(table.current().folders)
    assert unchanged_folder.path.endswith("pickup_date=2025-03-10")
    assert rows(table.read().select("trip_count", "total_revenue")) == [(1, 5), (1, 7)]

    silver.silver_table(lake).rollback(one_day_version.number)
    gold.refresh(lake)
    assert rows(table.read().select("pickup_hour")) == [(datetime(2025, 3, 10, 8),)]


def test_layer_reconciliation_detects_stale_gold_table(run, lake):
    run(make_trip_event(), make_trip_event(), make_trip_event(fare_amount=-1))
    gold.refresh(lake)
    run(KafkaRecord(3, make_trip_event(VendorID=2)))
    layers = (
        bronze.bronze_table(lake),
        silver.silver_table(lake),
        gold.gold_table(lake),
    )
    events_df, trips_df, totals_df = (table.read() for table in layers)
    counts_df = quality.reconcile_layers(
        cast_trip_fields(events_df), trips_df, totals_df
    )
    assert rows(counts_df) == [(date(2025, 3, 10), 4, 1, 1, 2, 1, 1)]


def test_legacy_table_without_log_positions_is_upgraded_once(spark, run, lake, zones):
    legacy_table = Table(
        lake.location("silver_trips"), silver.TRIP_COLUMNS, silver.BY_PICKUP_DAY
    )
    events_df = parse_events(
        log_rows(spark, make_trip_event(VendorID=1), make_trip_event(VendorID=2))
    )
    legacy_table.append(legacy_table.ensure(), silver.to_silver(events_df, zones))
    merged_version = run(
        KafkaRecord(0, make_trip_event(VendorID=2, total_amount=99), 15)
    )
    columns = ("vendor_id", "total_amount", "kafka_partition")
    assert read_silver_rows(lake, *columns) == [(1, 12, None), (2, 99, 15)]
    assert run() == merged_version


def test_backfill_is_idempotent_and_preserves_offsets(spark, run, lake, zones, awkward):
    merged_version = run(make_trip_event())
    trips_df = read_trip_file(spark, f"{awkward}/trip_records.parquet")
    backfilled_version = silver.backfill(lake, trips_df, zones)
    assert backfilled_version.progress == merged_version.progress
    assert set(merged_version.folders) < set(backfilled_version.folders)
    assert silver.backfill(lake, trips_df, zones) == backfilled_version


def test_trips_with_min_and_max_dates_are_stored(run, lake):
    run(make_trip_event("0001-01-01T00:00:00"), make_trip_event("9999-12-31T23:59:59"))
    assert gold.refresh(lake) == {"0001-01-01", "9999-12-31"}
    hours = rows(gold.gold_table(lake).read().select("pickup_hour"))
    assert hours == [(datetime(1, 1, 1),), (datetime(9999, 12, 31, 23),)]


def test_small_batch_updates_silver_and_gold_incrementally(spark, run, lake, tmp_path):
    run(*(make_trip_event(VendorID=n, fare_amount=n % 2) for n in range(5_000)))
    gold.refresh(lake)
    batch = (
        make_trip_event(VendorID=n, fare_amount=n % 2, total_amount=13)
        for n in range(4_970, 5_020)
    )
    assert run(*make_records(batch, 5_000)).rows_written == 50
    assert (
        count_shuffled_rows(spark, tmp_path / "events", lambda: gold.refresh(lake))
        <= 300
    )
    totals_df = (
        gold.gold_table(lake).read().select("trip_count", "avg_fare", "total_revenue")
    )
    assert rows(totals_df) == [(5_020, 0.5, 4_970 * 12 + 50 * 13)]


@pytest.mark.parametrize(
    ("wrong", "right", "revenue"), [(1e300, 2.5, 2.5), (0, None, None)]
)
def test_correction_fully_retracts_previous_amount_from_gold(
    run, lake, wrong, right, revenue
):
    run(
        make_trip_event(total_amount=wrong),
        *(make_trip_event(VendorID=n, total_amount=None) for n in range(2, 500)),
    )
    gold.refresh(lake)
    assert run(KafkaRecord(999, make_trip_event(total_amount=right))).rows_written == 1
    gold.refresh(lake)
    totals_df = gold.gold_table(lake).read().select("trip_count", "total_revenue")
    assert rows(totals_df) == [(499, revenue)]


def test_incremental_gold_matches_full_recompute(spark, lake, zones, generated):
    full_log = pq.read_table(f"{generated}/trip_log.parquet")
    for batch in (full_log[600:], full_log[:300], full_log[250:600]):
        silver.merge(lake, spark.createDataFrame(batch), zones)
        gold.refresh(lake)
    trips_df = silver.to_silver(parse_events(spark.createDataFrame(full_log)), zones)
    assert_same_rows(
        gold.gold_table(lake).read(), gold.aggregate_hourly_totals(trips_df)
    )


def test_replay_adds_repaired_trips_once_despite_failure(spark, run, lake, zones):
    events = [
        make_trip_event(),
        make_trip_event("2025-03-10 08:15:00", total_amount=99),
        make_trip_event("2025-03-10T08:20:00.25Z", fare_amount="7.5"),
        make_trip_event("2025-03-10T08:20:00", fare_amount="8"),
        make_trip_event(fare_amount="1e3"),
    ]
    merged_version = run(*events)
    bronze.quarantine_rejects(lake, log_rows(spark, *events))
    with stops_before_committing("replayed_trips"):
        recovery.replay_rejects(lake, zones)
    for _ in range(2):
        outcomes_df = (
            recovery.replay_rejects(lake, zones)
            .read()
            .select("kafka_offset", "outcome")
        )
        assert rows(outcomes_df) == [
            (1, "known"),
            (2, "superseded"),
            (3, "added"),
            (4, "rejected"),
        ]
    assert read_silver_rows(lake, "fare_amount", "total_amount") == [(8, 12), (10, 12)]
    assert rows(gold.gold_table(lake).read().select("trip_count", "avg_fare")) == [
        (2, 9)
    ]
    assert silver.silver_table(lake).current().progress == merged_version.progress


def test_zone_restatement_rewrites_only_affected_partitions(spark, run, lake):
    unaffected_trip = make_trip_event(NEXT_DAY, PULocationID=3, DOLocationID=3)
    merged_version = run(
        make_trip_event(),
        make_trip_event(PULocationID=2, DOLocationID=1, total_amount=5),
        unaffected_trip,
    )
    corrected_zones_df = make_dataframe(
        spark, location_id=[1, 2, 3], zone_name=["Pier", "Docks", "docks "]
    )
    hour = datetime(2025, 3, 10, 8)
    assert rows(restatement.restate_zones(lake, corrected_zones_df)) == [
        (hour, "Docks", 2, 1, 17, 5),
        (hour, "Pier", 0, 1, None, 12),
    ]
    restated_version = silver.silver_table(lake).current()
    assert read_silver_rows(lake, "pickup_zone", "dropoff_zone")[:2] == [
        ("Docks", "Pier"),
        ("Pier", "Docks"),
    ]
    assert (restated_version.rows_written, restated_version.progress) == (
        2,
        merged_version.progress,
    )
    assert rows(restatement.restate_zones(lake, corrected_zones_df)) == []
    assert silver.silver_table(lake).current() == restated_version


def test_refunds_are_matched_with_their_trips(spark):
    refund = {"fare_amount": -10, "total_amount": -12}
    log_df = log_rows(
        spark,
        make_trip_event(),
        make_trip_event(**refund),
        make_trip_event(fare_amount=-4, total_amount=-5),
        make_trip_event(DOLocationID=3, total_amount=20),
        make_trip_event(DOLocationID=4, **refund),
        make_trip_event(DOLocationID=3, fare_amount=-1),
    )
    net_revenue_df = revenue.net_of_refunds(parse_typed_records(log_df, "total_amount"))
    assert rows(net_revenue_df) == [(1, date(2025, 3, 10), 2, 1, 1, 32, 5, 27)]


def test_totals_exceeding_itemized_charges_are_grouped_by_discrepancy(spark):
    log_df = log_rows(
        spark,
        make_trip_event(total_amount=11.75),
        make_trip_event(NEXT_DAY, tip_amount=1, total_amount=12.75),
        make_trip_event(DOLocationID=3, tip_amount=1.1, extra=0.9),
        make_trip_event(DOLocationID=4, total_amount=None),
    )
    discrepancies_df = revenue.unexplained_amounts(
        extract_clean_trips(log_df, "total_amount", *revenue.CHARGES)
    )
    assert rows(discrepancies_df) == [
        (1, 175, 2, datetime(2025, 3, 10, 8, 15), datetime(2025, 3, 11))
    ]
