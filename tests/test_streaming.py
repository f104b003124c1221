"""Test streaming jobs across micro-batches with out-of-order records, duplicates, failures and restarts."""

import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from ridelake.cdc.mirror import Mirror
from ridelake.cdc.source_tables import CUSTOMER_COLUMNS, CUSTOMERS
from ridelake.operators.keyed import union_with_label
from ridelake.plain_sql import load_statement
from ridelake.sources.logs import open_log
from ridelake.streaming import mirrors, monitors, trips
from ridelake.streaming.runner import ONCE, Trigger, start, await_streams
from ridelake.trips.bronze import bronze_table
from ridelake.trips.events import to_bronze
from ridelake.trips.gold import gold_table
from ridelake.trips.silver import silver_table
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.faults import stops_before_committing
from tests.support.records import KafkaRecord, change, make_records, make_trip_event
from tests.support.traffic import count_shuffled_rows


@pytest.fixture
def feed(log, awkward):
    """Stream an out-of-order log as four overlapping files, injecting one failure before a commit."""

    def feed_with_failure(log_name: str, run_stream, stopped_table: str) -> None:
        full_log = pq.read_table(f"{awkward}/{log_name}.parquet")
        log.add_table(full_log[150:])
        log.add_table(full_log[:0])
        run_stream()
        log.add_table(full_log[:100])
        log.add_table(full_log[80:200])
        with stops_before_committing(stopped_table):
            run_stream()
        run_stream()

    return feed_with_failure


@pytest.fixture
def expected(awkward):
    def run_reference_query(name: str, condition: str = "true"):
        return run_sql(
            f"SELECT * FROM ({load_statement(name)}) WHERE {condition}", awkward
        )

    return run_reference_query


def make_blocking_stream_job(start_stream, *args):
    return lambda: await_streams(start_stream(*args))


def read_with_customers_label(table):
    return union_with_label("source_table", {"customers": table.read()})


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("30 seconds", 30),
        (" 1 Second ", 1),
        ("0 seconds", 0),
        ("2 minutes", 5),
        ("1.5 seconds", 5),
    ],
)
def test_trigger_interval_parsing(text, seconds):
    assert Trigger.every(text).options() == {"processingTime": f"{seconds} seconds"}


def test_input_is_capped_per_batch_and_rerun_reads_nothing(lake, log):
    for offset in range(3):
        log.add(KafkaRecord(offset, make_trip_event()))
    batch_counts = []
    for _ in range(2):
        await_streams(query := trips.into_bronze(lake, log))
        batch_counts.append(
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
        )
    assert batch_counts == [3, 0]
    assert bronze_table(lake).read().count() == 3


def test_micro_batch_is_read_once_even_if_it_overlaps_bronze(lake, log):
    log.add(*make_records([make_trip_event()] * 6))
    log.add(*make_records([make_trip_event()] * 7, first_offset=3))
    await_streams(query := trips.into_bronze(lake, log))
    assert [progress.numInputRows for progress in query.recentProgress] == [6, 7]
    assert bronze_table(lake).read().count() == 10


def test_large_file_is_ingested_in_batches(spark, lake, log):
    log.add(*make_records([make_trip_event()] * 30))
    await_streams(
        trips.into_bronze(lake, open_log(spark, f"{log.path}?max_records_per_batch=10"))
    )
    assert [version.rows_written for version in bronze_table(lake).history()] == [
        0,
        10,
        10,
        10,
    ]


@pytest.mark.parametrize("stopped_table", ["bronze_trips", "silver_trips"])
def test_bronze_and_silver_recover_from_failure(
    lake, log, zones, feed, expected, stopped_table
):
    def run_both_streams():
        await_streams(trips.into_bronze(lake, log))
        await_streams(trips.bronze_into_silver(lake, zones))

    feed("trip_log", run_both_streams, stopped_table)
    assert_same_rows(bronze_table(lake).records(), expected("trip_bronze"))
    assert_same_rows(silver_table(lake).read(), expected("trip_silver"))


def test_running_streams_pick_up_new_records(lake, log, zones):
    every_second = Trigger.every("1 second")
    streams = [
        trips.bronze_into_silver(lake, zones, every_second),
        trips.into_bronze(lake, log, every_second),
    ]
    try:
        for offset, value in enumerate(
            ["junk", make_trip_event(total_amount=1), make_trip_event(total_amount=2)]
        ):
            log.add(KafkaRecord(offset, value))
            deadline = time.monotonic() + 120
            while silver_table(lake).current().progress.marks != {0: offset}:
                assert (
                    all(stream.isActive for stream in streams)
                    and time.monotonic() < deadline
                )
                time.sleep(0.2)
    finally:
        for stream in streams:
            stream.stop()
    assert rows(silver_table(lake).read().select("total_amount")) == [(2,)]


def test_stream_retries_after_write_conflict_with_compaction(lake, log):
    table, attempts = bronze_table(lake), []

    def parse_with_concurrent_commit(batch_df):
        if not attempts:
            table.commit(table.current(), "compact")
        attempts.append(batch_df)
        return to_bronze(batch_df)

    log.add(KafkaRecord(0, make_trip_event()))
    ingest = partial(table.land, parse=parse_with_concurrent_commit)
    await_streams(start(lake, "contested", log.stream(), ingest, ONCE))
    assert (len(attempts), table.read().count()) == (2, 1)


def test_gold_recovers_from_failure(lake, log, zones, feed, expected):
    feed(
        "trip_log",
        make_blocking_stream_job(trips.into_gold, lake, log, zones),
        "gold_trips",
    )
    assert_same_rows(gold_table(lake).read(), expected("trip_gold"))


def test_mirror_recovers_from_failure(lake, log, feed, expected):
    feed(
        "customer_log",
        make_blocking_stream_job(mirrors.into_mirror, lake, CUSTOMERS, log),
        "silver_customers",
    )
    assert_same_rows(
        Mirror(lake, CUSTOMERS).rows(CUSTOMER_COLUMNS), expected("mirrored_customers")
    )


def test_mirror_schema_evolves_while_streaming(lake, log):
    log.add(KafkaRecord(0, change("c", 1)))
    log.add(KafkaRecord(1, change("c", 2, notes="new")))
    await_streams(mirrors.into_mirror(lake, CUSTOMERS, log))
    assert rows(Mirror(lake, CUSTOMERS).rows().select("id", "notes")) == [
        (1, None),
        (2, "new"),
    ]


def test_fleet_summary_recovers_from_failure(lake, log, feed, expected):
    feed(
        "driver_log",
        make_blocking_stream_job(mirrors.into_fleet_summary, lake, log),
        "fleet_by_city",
    )
    assert_same_rows(mirrors.read_fleet_summary(lake), expected("fleet_by_city"))


def test_fleet_summary_shuffles_only_batch_rows(spark, lake, log, tmp_path):
    run_stream = make_blocking_stream_job(mirrors.into_fleet_summary, lake, log)
    log.add(*make_records(change("r", n, city="A") for n in range(10_000)))
    run_stream()
    log.add(
        *make_records(
            (change("u", n, 2, city="B", rating=4) for n in range(100)), 10_000
        )
    )
    assert count_shuffled_rows(spark, tmp_path / "events", run_stream) <= 1_000
    assert rows(mirrors.read_fleet_summary(lake)) == [
        ("A", 9_900, 0, 0, None),
        ("B", 100, 0, 100, 4),
    ]


def test_fleet_summary_omits_cities_without_drivers(lake, log):
    log.add(
        *make_records(
            [change("c", 1, city="A", rating="AZ8="), change("c", 2, city="B")]
        )
    )
    log.add(
        *make_records(
            [change("u", 1, 2, city="C", rating=-1, active="y"), change("d", 2, 2)], 2
        )
    )
    await_streams(mirrors.into_fleet_summary(lake, log))
    assert rows(mirrors.read_fleet_summary(lake)) == [("C", 1, 1, 1, -1.0)]


@pytest.mark.parametrize(
    "stopped_table", ["counted_events_customers", "change_counts_customers"]
)
def test_change_counts_recover_from_failure(lake, log, feed, expected, stopped_table):
    feed(
        "customer_log",
        make_blocking_stream_job(monitors.into_counts, lake, CUSTOMERS, log),
        stopped_table,
    )
    counts_df = read_with_customers_label(monitors.counts_table(lake, CUSTOMERS))
    assert_same_rows(
        counts_df, expected("quarter_hour_counts", "source_table = 'customers'")
    )


def get_inactivity_gaps(lake):
    return monitors.detect_activity_gaps(
        read_with_customers_label(monitors.signs_of_life_table(lake, CUSTOMERS))
    )


def test_inactivity_monitor_recovers_from_failure(lake, log, feed, expected):
    run_monitor = make_blocking_stream_job(
        monitors.into_signs_of_life, lake, CUSTOMERS, log
    )
    feed("customer_log", run_monitor, "signs_of_life_customers")
    assert_same_rows(
        get_inactivity_gaps(lake), expected("silences", "source_table = 'customers'")
    )


def test_late_records_split_and_close_inactivity_gap(lake, log):
    make_activity_event = partial(change, "m", None)
    gap_durations = []
    for batch_index, timestamps_ms in enumerate(
        [(0, 900_000), (450_000,), (300_000, 599_999), (600_000,)]
    ):
        log.add(
            *make_records(map(make_activity_event, timestamps_ms), 10 * batch_index)
        )
        await_streams(monitors.into_signs_of_life(lake, CUSTOMERS, log))
        gap_durations.append(
            [
                seconds
                for (seconds,) in rows(
                    get_inactivity_gaps(lake).select("silent_seconds")
                )
            ]
        )
    assert gap_durations == [[900], [450, 450], [300.001], []]
