"""Measure rows read, shuffled and sorted, using a Spark event log enabled only while a job runs."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Count the shuffle records written by ``job``. ``log_dir`` is created for the event log."""
    tasks = collect_task_metrics(spark, log_dir, job)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_input_rows(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Count the records that ``job`` reads from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, log_dir, job)
    )


def max_rows_sorted_per_task(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Return the maximum number of records read by one task in any sort stage of ``job``."""
    events = _capture_spark_events(spark, log_dir, job)
    stages = (event["Stage Info"] for event in events if "Stage Info" in event)
    sort_stage_ids = {
        stage["Stage ID"]
        for stage in stages
        if any(metric["Name"] == "sort time" for metric in stage["Accumulables"])
    }
    tasks = (
        e["Task Metrics"]
        for e in events
        if "Task Metrics" in e and e["Stage ID"] in sort_stage_ids
    )
    return max(
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return the Spark metrics for each of its tasks."""
    events = _capture_spark_events(spark, log_dir, job)
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _capture_spark_events(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    spark_conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        spark_conf.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "job").read_text().splitlines()))
