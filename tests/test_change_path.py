"""Tests for CDC bronze and mirrors: incremental loads, replay, recovery, new columns, repair."""

import json
import random

import pyarrow.parquet as pq
import pytest

from ridelake.cdc import bronze, evolution, partial, reconcile
from ridelake.cdc.envelope import parse_changes
from ridelake.cdc.mirror import MIN_BUCKETS, CompactionPolicy, Mirror
from ridelake.cdc.queries import state_as_of
from ridelake.cdc.source_tables import CUSTOMER_COLUMNS, CUSTOMERS, DRIVERS
from ridelake.plain_sql import load_statement
from ridelake.plans import inventory, maintenance
from ridelake.sources.inputs import InputFolder
from ridelake.sources.offsets import OffsetRange
from ridelake.storage.versions import Folder
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    records,
    rows,
    run_sql,
)
from tests.support.faults import stops_before_committing
from tests.support.records import KafkaRecord, change, log_rows, make_records, utc
from tests.support.traffic import count_shuffled_rows


@pytest.fixture
def mirror(lake) -> Mirror:
    return Mirror(lake, CUSTOMERS)


@pytest.fixture
def run(lake, log, mirror):
    """Return a function that appends values to the log at new offsets and runs bronze and silver."""
    offsets = iter(range(0, 10**9, 10**6))

    def append_and_run(*values):
        log.add(*make_records(values, next(offsets)))
        bronze.ingest(lake, CUSTOMERS, log)
        return mirror.catch_up()

    return append_and_run


def test_bronze_keeps_malformed_values_and_drops_tombstones(lake, log):
    value = change("u", 241, ts_ms="1741000000819", lsn=27380024, name="Zoë")
    log.add(*make_records([value, None, value[:-1]]))
    valid, corrupt = records(
        bronze.ingest(lake, CUSTOMERS, log).read().orderBy("kafka_offset")
    )
    assert (valid["op"], valid["ts_ms"], valid["source_lsn"]) == (
        "u",
        1741000000819,
        27380024,
    )
    assert (valid["before_json"], valid["value_json"]) == (None, value)
    assert json.loads(valid["after_json"]) == {"id": 241, "name": "Zoë"}
    assert (corrupt["op"], corrupt["after_json"], corrupt["value_json"]) == (
        None,
        None,
        value[:-1],
    )


def test_overlapping_offset_ranges_do_not_create_duplicates(lake, log):
    log.add(*make_records(change("c", n) for n in range(6)))
    table = bronze.ingest(lake, CUSTOMERS, log, OffsetRange({0: 2}, {0: 4}))
    assert rows(table.read().select("kafka_offset")) == [(2,), (3,)]
    assert bronze.get_resume_offsets(lake, CUSTOMERS) == OffsetRange({0: 4})
    for _ in range(2):
        bronze.ingest(lake, CUSTOMERS, log)
    assert rows(table.read().select("kafka_offset")) == [(n,) for n in range(6)]
    assert table.current().number == 2


def test_quarantine_rerun_appends_only_new_rejects(spark, lake):
    batch = ["junk", change("c", 1), None, change("t", 1)]
    bronze.quarantine(lake, CUSTOMERS, log_rows(spark, *batch))
    table = bronze.quarantine(
        lake, CUSTOMERS, log_rows(spark, *batch, "{}", change("u", "abc"))
    )
    reasons = rows(table.read().select("kafka_offset", "reason"))
    assert reasons == [
        (0, "not_json"),
        (3, "unknown_op"),
        (4, "no_payload"),
        (5, "no_id"),
    ]


def test_deduplication_keeps_earliest_copy_of_each_record(spark, lake, mirror):
    bronze_df = bronze.to_bronze(log_rows(spark, change("c", 1), change("c", 2)))
    runs_df = bronze_df.selectExpr("*", "explode(sequence(3, kafka_offset + 1)) AS run")
    duplicated_df = runs_df.selectExpr("*", "timestamp_seconds(run) AS ingested_at")
    target = bronze.bronze_table(lake, CUSTOMERS)
    deduplicated_df = bronze.copy_without_repeats(duplicated_df, target)
    assert rows(deduplicated_df.select("kafka_offset", "copies_removed")) == [
        (0, 2),
        (1, 1),
    ]
    assert rows(target.read().selectExpr("unix_seconds(ingested_at)")) == [(1,), (2,)]
    assert_same_rows(target.records(), bronze_df)
    mirror.catch_up()
    assert rows(mirror.rows([])) == [(1,), (2,)]
    with pytest.raises(ValueError, match="already holds rows"):
        bronze.copy_without_repeats(duplicated_df, target)


def test_timestamp_ties_are_broken_by_higher_lsn_then_higher_offset(run, mirror):
    run(
        change("u", 1, lsn=9, name="higher lsn"),
        change("u", 1, lsn=8, name="lower lsn"),
        change("u", 2, name="lower offset"),
        change("u", 2, name="higher offset"),
        change("u", 3, ts_ms=-5, name="timed"),
        change("d", 3, ts_ms=None),
    )
    assert rows(mirror.rows(["name"])) == [
        (1, "higher lsn"),
        (2, "higher offset"),
        (3, "timed"),
    ]


def test_stale_changes_do_not_overwrite_or_restore_rows(run, mirror):
    run(
        change("u", 1, ts_ms=20, name="new"),
        change("d", 2, ts_ms=20),
        change("d", 3, ts_ms=20),
    )
    run(
        *(change("u", n, ts_ms=10, name="old") for n in (1, 2)),
        change("c", 3, 30, name="again"),
    )
    assert rows(mirror.rows(["name"])) == [(1, "new"), (3, "again")]


def test_deleting_every_row_leaves_an_empty_mirror(run, mirror):
    run(*(change("r", n) for n in range(40)))
    run(*(change("d", n, ts_ms=2) for n in range(40)))
    assert rows(mirror.rows()) == []


def test_offsets_advance_past_rejects_and_empty_run_is_noop(run, mirror):
    first = run(change("c", 1))
    second = run("junk", change("t", 1))
    assert second.folders == first.folders
    assert second.progress.marks == {0: 10**6 + 1}
    assert run() == second


def test_schema_evolves_from_single_image_in_large_batch(run, mirror):
    run(change("c", 0, name="before"))
    run(
        *(change("c", n) for n in range(1, 20_000)),
        change("c", 20_000, phone="555", tags=[1]),
    )
    assert mirror.rows().columns == ["id", *CUSTOMERS.columns, "phone", "tags"]
    evolved_df = mirror.rows(["phone", "tags"]).filter("id = 0 OR phone IS NOT NULL")
    assert rows(evolved_df) == [(0, None, None), (20_000, "555", "[1]")]


def test_keys_with_invalid_column_names_are_logged_and_preserved(run, mirror, caplog):
    run(
        change(
            "c", 1, **{"name": "a", "NAME": "b", "x;y": "c", "_winner": "d", "op": "e"}
        )
    )
    run(change("c", 1, ts_ms=0))
    assert mirror.rows().columns == ["id", *CUSTOMERS.columns, "_winner", "op"]
    assert "['NAME', 'x;y']" in caplog.text
    assert rows(mirror.rows(["NAME", "x;y", "_winner", "op"])) == [
        (1, "b", "c", "d", "e")
    ]


def test_schema_evolution_handles_thousands_of_new_keys(run, mirror, caplog):
    new_fields = {f"k{n:04d}": n for n in range(2_100)}
    run(change("c", 1, **new_fields, **{"z z": "unsafe"}))
    assert mirror.rows().columns == ["id", *CUSTOMERS.columns, *new_fields]
    assert rows(mirror.rows(["k0000", "k2099"])) == [(1, "0", "2099")]
    assert "['z z']" in caplog.text


def test_merge_fails_when_new_keys_exceed_limit(run, mirror, monkeypatch):
    monkeypatch.setattr(evolution, "MAX_NEW_KEYS", 8)
    with pytest.raises(ValueError, match="at most 8 new image keys"):
        run(change("c", 1, **{f"k{n}": n for n in range(9)}))
    assert rows(mirror.rows()) == []


def test_small_batch_writes_only_changed_rows(run):
    first = run(*(change("r", n) for n in range(200)))
    second = run(change("u", 7, ts_ms=2))
    assert set(first.folders) < set(second.folders)
    assert (second.operation, second.rows_written) == ("merge", 1)


def test_row_image_preserves_json_type_and_numeric_precision(spark):
    images = [
        '"abc"',
        '"{\\"id\\":5}"',
        '[{"id":5}]',
        '{"z":12345678901234567.89,"id":5,"e":[1e400,-0.10],"s":"1e400 \\" 7"}',
    ]
    values = [
        f'{{"payload": {{"op": "c", "before": null, "after": {image}}}}}'
        for image in images
    ]
    bronze_rows = (
        bronze.to_bronze(log_rows(spark, *values)).orderBy("kafka_offset").collect()
    )
    assert [(row.before_json, row.after_json) for row in bronze_rows] == [
        (None, i) for i in images
    ]
    rejected_df = bronze.rejects(log_rows(spark, *values)).select(
        "kafka_offset", "reason"
    )
    assert rows(rejected_df) == [(0, "no_id"), (1, "no_id"), (2, "no_id")]


def test_forged_sentinel_does_not_bypass_json_validation(spark):
    forged = '{"<seal>":true,"payload":{"op":"c","after":{"id":5}}} junk}'
    assert rows(bronze.to_bronze(log_rows(spark, forged)).select("op")) == [(None,)]
    assert rows(bronze.rejects(log_rows(spark, forged)).select("reason")) == [
        ("not_json",)
    ]


def test_buckets_double_as_the_mirror_grows(spark, lake):
    first = Mirror(lake, CUSTOMERS).merge(
        parse_changes(log_rows(spark, *(change("r", n) for n in range(200))))
    )
    mirror = Mirror(lake, CUSTOMERS, bucket_bytes=first.size // MIN_BUCKETS - 1)
    second = mirror.merge(
        parse_changes(log_rows(spark, KafkaRecord(200, change("d", 0, ts_ms=2))))
    )
    assert len({folder.partition for folder in second.folders}) == 2 * MIN_BUCKETS
    assert rows(mirror.rows([])) == [(n,) for n in range(1, 200)]


@pytest.mark.parametrize("stopped_table", ["bronze_customers", "silver_customers"])
def test_interrupted_run_leaves_mirror_unchanged_until_restart(
    run, mirror, stopped_table
):
    version_before = run(change("c", 1), change("c", 2))
    with stops_before_committing(stopped_table):
        run(change("d", 1, ts_ms=2), change("c", 3, phone="555"))
    assert mirror.table.current() == version_before
    run()
    assert rows(mirror.rows(["phone"])) == [(2, None), (3, "555")]


@pytest.mark.parametrize("seed", [1, 2])
def test_mirror_is_independent_of_batch_boundaries_order_and_replay(
    spark, lake, mirror, awkward, seed
):
    full_log = pq.read_table(f"{awkward}/customer_log.parquet")
    rng = random.Random(seed)
    boundaries = [
        0,
        *sorted(rng.sample(range(full_log.num_rows), 3)),
        full_log.num_rows,
    ]
    batches = [full_log[start:end] for start, end in zip(boundaries, boundaries[1:])]
    for batch in rng.sample(batches, len(batches)):
        bronze.land(lake, CUSTOMERS, spark.createDataFrame(batch))
        mirror.catch_up()
    mirror.merge(parse_changes(spark.createDataFrame(batches[0])))
    expected = run_sql(load_statement("mirrored_customers"), awkward)
    assert_same_rows(mirror.rows(CUSTOMER_COLUMNS), expected)


def test_partial_image_merge_is_independent_of_batching(spark, lake, awkward):
    full_log = pq.read_table(f"{awkward}/customer_log.parquet")
    for batch in (full_log[300:], full_log[:150], full_log[100:350], full_log[:0]):
        bronze.land(lake, CUSTOMERS, spark.createDataFrame(batch))
        merged_df = partial.catch_up(lake, CUSTOMERS, CUSTOMER_COLUMNS)
    assert_same_rows(
        merged_df, run_sql(load_statement("customers_from_partial_images"), awkward)
    )
    with pytest.raises(ValueError, match="started with the columns"):
        partial.catch_up(lake, CUSTOMERS, ["name"])


def test_catch_up_after_rollback_reapplies_changes(run, lake, mirror):
    base_version = run(change("c", 1, name="a"), change("c", 2, name="b"))
    run(
        change("u", 1, ts_ms=2, name="c"),
        change("d", 2, ts_ms=2),
        change("c", 3, name="d"),
    )
    bronze_version = bronze.bronze_table(lake, CUSTOMERS).current()
    assert mirror.table.rollback(base_version.number).progress == base_version.progress
    assert rows(mirror.rows(["name"])) == [(1, "a"), (2, "b")]
    assert bronze.bronze_table(lake, CUSTOMERS).current() == bronze_version
    mirror.catch_up()
    assert rows(mirror.rows(["name"])) == [(1, "c"), (3, "d")]


def test_state_as_of_cutoff_after_last_record_matches_mirror(spark, awkward):
    state_df = state_as_of(spark, awkward, utc("2030-01-01T00:00:00")).drop("ts_ms")
    assert_same_rows(state_df, run_sql(load_statement("mirrored_customers"), awkward))


@pytest.mark.parametrize("source", [CUSTOMERS, DRIVERS], ids=lambda source: source.name)
def test_resync_repairs_all_mismatches_and_is_idempotent(spark, lake, awkward, source):
    inputs = InputFolder(spark, awkward)
    mirror = Mirror(lake, source)
    mirror.merge(parse_changes(inputs.records(source.log_name)))
    extract_df = inputs.extract(source.name)
    assert not reconcile.resync(mirror, extract_df).isEmpty()
    repaired_version = mirror.table.current()
    assert reconcile.find_mismatches(
        mirror.rows(extract_df.columns[1:]), extract_df
    ).isEmpty()
    assert reconcile.resync(mirror, extract_df).isEmpty()
    assert mirror.table.current() == repaired_version


def test_repair_is_preserved_on_replay_and_overwritten_by_newer_change(
    spark, run, log, mirror
):
    merged_version = run(
        *(change("c", n, ts_ms=5, name="stale", notes="kept") for n in (1, 2, 3))
    )
    reconcile.resync(mirror, make_dataframe(spark, id=[1, 2], name=["right", "right"]))
    assert mirror.table.current().progress == merged_version.progress
    mirror.merge(parse_changes(log.read()))
    run(change("u", 2, ts_ms=6, name="newer"))
    assert rows(mirror.rows(["name", "notes"])) == [
        (1, "right", "kept"),
        (2, "newer", None),
    ]


def test_changes_between_versions_reads_only_changed_buckets(run, mirror):
    old_version = run(*(change("r", n, name="a") for n in range(200)))
    new_version = run(change("u", 7, ts_ms=2, name="b", phone="555"))
    changes_df = mirror.changes_between(old_version, new_version)
    actual_df = changes_df.select(
        "id", "change_type", "old_name", "new_name", "old_phone", "new_phone"
    )
    assert rows(actual_df) == [(7, "update", "a", "b", None, "555")]
    assert len(changes_df.inputFiles()) == 2


def test_checksums_detect_value_moved_between_columns(spark):
    mirror_df = make_dataframe(
        spark, id=[-1, 0, 4], name=["a", "a", None], phone=[None, None, "a"]
    )
    extract_df = make_dataframe(
        spark, id=[-1, 1, 4], name=["a", "a", "a"], phone=[None, "", None]
    )
    assert rows(reconcile.compare_range_checksums(mirror_df, extract_df, bits=2)) == [
        (-4, -1, 1, 1, True),
        (0, 3, 1, 1, False),
        (4, 7, 1, 1, False),
    ]


def test_audit_of_stored_rows_reports_cause_of_each_mismatch(spark, run, lake, mirror):
    run(*(change("r", n, name="a") for n in range(600)))
    mirror.repair(make_dataframe(spark, id=[301], op=["u"], name=["planted"]))
    bronze.land(
        lake, CUSTOMERS, log_rows(spark, KafkaRecord(900, change("d", 302, ts_ms=2)))
    )
    ids = [n for n in range(601) if n != 302]
    extract_df = make_dataframe(spark, id=ids, name=["a"] * len(ids))
    version_before = mirror.table.current()
    assert rows(reconcile.audit_stored(mirror, extract_df)) == [
        (301, "different", "name", "damaged"),
        (302, "missing_in_source", None, "behind"),
        (600, "missing_in_silver", None, "upstream"),
    ]
    ranges = rows(reconcile.stored_checksums(mirror, extract_df))
    assert ranges[0] == (0, 255, 256, 256, True)
    assert [row[:4] for row in ranges if not row[4]] == [
        (300, 303, 4, 3),
        (600, 603, 0, 1),
    ]
    assert mirror.table.current() == version_before


class TestBacklog:
    @pytest.fixture
    def mirror(self, lake) -> Mirror:
        return Mirror(
            lake, CUSTOMERS, backlog=CompactionPolicy(max_share=9, max_batches=2)
        )

    @pytest.fixture
    def loaded(self, run):
        return run(*(change("r", n, ts_ms=5, name="first") for n in range(100)))

    @staticmethod
    def changed(mirror) -> list[tuple]:
        return rows(mirror.rows(["name"]).filter("id < 4"))

    @pytest.mark.parametrize("unit", [1, 2**30])
    def test_compaction_selects_folders_by_relative_size(self, unit):
        def select_sizes(*sizes):
            folders = [Folder("", "0", size * unit) for size in sizes]
            return [
                folder.size // unit
                for folder in CompactionPolicy(max_batches=4).due(folders)
            ]

        assert select_sizes(100, 60, 40) == select_sizes(100, 1, 1, 1, 1) == []
        assert select_sizes(100, 60, 41) == [100, 60, 41]
        assert select_sizes(100, 20, 2, 1, 1, 1) == [2, 1, 1, 1]
        assert select_sizes(100, 16, 8, 4, 2, 1) == [2, 1]

    def test_read_and_change_feed_shuffles_are_bounded_by_batch_size(
        self, spark, run, mirror, tmp_path, nothing_is_small
    ):
        old_version = run(*(change("r", n, name="a") for n in range(10_000)))
        new_version = run(*(change("u", n, ts_ms=2, name="b") for n in range(100)))
        assert (
            len(mirror.table.partitions_changed(old_version.number, new_version))
            == MIN_BUCKETS
        )
        live_df = mirror.rows()
        changes_df = mirror.changes_between(old_version, new_version)
        assert (
            200 <= count_shuffled_rows(spark, tmp_path / "live", live_df.toArrow) <= 400
        )
        assert count_shuffled_rows(spark, tmp_path / "feed", changes_df.toArrow) <= 800
        actual_df = changes_df.select("id", "old_name", "new_name")
        assert (live_df.count(), rows(actual_df)) == (
            10_000,
            [(n, "a", "b") for n in range(100)],
        )

    def test_exceeding_max_batches_compacts_only_the_backlog(self, run, mirror, loaded):
        run(
            change("u", 1, 7, name="newer"),
            change("d", 2, 7),
            change("u", 3, 4, name="older"),
        )
        backlog_version = run(
            change("u", 1, 6, name="late"), change("u", 2, 6, name="revived")
        )
        assert set(loaded.folders) < set(backlog_version.folders)
        assert self.changed(mirror) == [(0, "first"), (1, "newer"), (3, "first")]
        assert mirror.rows().count() == 99

        compacted = run(change("u", 1, 8, name="newest"))
        assert set(loaded.folders) < set(compacted.folders)
        assert len(compacted.folders) <= len(backlog_version.folders)
        assert self.changed(mirror) == [(0, "first"), (1, "newest"), (3, "first")]
        assert mirror.rows().count() == 99

    def test_compaction_merges_backlog_into_one_folder_per_bucket(
        self, run, lake, mirror, loaded
    ):
        backlog_version = run(change("u", 1, 7, phone="555"), change("d", 2, 7))
        compacted = maintenance.compact(mirror.table)
        assert (len(compacted.folders), compacted.progress) == (
            MIN_BUCKETS,
            backlog_version.progress,
        )
        expected_df = inventory.read_table(
            lake, "silver_customers", backlog_version.number
        )
        assert_same_rows(mirror.rows(), expected_df)

    def test_repair_takes_precedence_over_backlog_change(
        self, spark, run, mirror, loaded
    ):
        run(change("u", 1, 7, name="wrong"))
        reconcile.resync(mirror, make_dataframe(spark, id=[1], name=["right"]))
        assert rows(mirror.rows(["name"])) == [(1, "right")]

    def test_purges_only_expired_delete_markers_without_restoring_rows(
        self, run, mirror, loaded
    ):
        backlog_version = run(
            change("d", 1, 999), change("d", 2, 1_000), change("d", 200, None)
        )
        purged_version = mirror.forget_deletes(before=utc("1970-01-01T00:00:01"))
        assert purged_version.progress == backlog_version.progress
        assert self.changed(mirror) == [(0, "first"), (3, "first")]
        stored_df = mirror.table.read().filter("id IN (1, 2, 200)")
        assert rows(stored_df.select("id")) == [(2,), (200,)]

    def test_rebucketing_does_not_duplicate_ids(self, spark, run, lake, loaded):
        backlog_version = run(change("u", 1, 7, name="newer"))
        rebucketed = Mirror(
            lake, CUSTOMERS, bucket_bytes=backlog_version.size // MIN_BUCKETS - 1
        )
        rebucketed.merge(parse_changes(log_rows(spark)))
        assert self.changed(rebucketed) == [
            (0, "first"),
            (1, "newer"),
            (2, "first"),
            (3, "first"),
        ]
