"""Tests for jobs whose tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from ridelake.plain_sql import load_statement
from ridelake.sources.inputs import TRIP_LOG, InputFolder
from ridelake.trips import bronze, events, publish
from tests.support.compare import assert_same_rows, rows, run_sql

pytestmark = pytest.mark.usefixtures("many_tasks")


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_bronze_stores_each_record_exactly_once(spark, lake, awkward):
    table = bronze.bronze_table(lake)
    log = InputFolder(spark, awkward).log(TRIP_LOG)
    table.land(
        log.read(), parse=lambda df: fail_first_task_attempt(events.to_bronze(df))
    )
    assert_same_rows(table.records(), run_sql(load_statement("trip_bronze"), awkward))


def test_published_offsets_have_no_gaps_or_duplicates(spark, log, awkward):
    trips_df = events.read_trip_file(spark, f"{awkward}/trip_records.parquet")
    log.publish(fail_first_task_attempt(publish.to_events(trips_df).repartition(5)))
    offsets_by_partition = {}
    for partition, offset in rows(log.read().select("kafka_partition", "kafka_offset")):
        offsets_by_partition.setdefault(partition, []).append(offset)
    assert sum(map(len, offsets_by_partition.values())) == trips_df.count()
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
