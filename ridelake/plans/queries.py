"""Run the full pipeline on a folder of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.health.measure import DriftDetected, import_history
from ridelake.health.queries import DEFAULT_RUN_TIME, health_log
from ridelake.plans.full_run import HEALTH_TABLES, LOADED_TABLES, run_lake
from ridelake.plans.inventory import row_counts
from ridelake.sources.inputs import InputFolder
from ridelake.storage.lake import Lake


def full_run(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run every stage in a scratch lake and return table row counts, even if drift is detected."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    import_history(lake, health_log(spark, folder))
    report = run_lake(lake, inputs.logs(), inputs.zones(), inputs.extracts(), run_time)
    report.raise_on_failure(DriftDetected)
    return row_counts(lake, (*LOADED_TABLES, *HEALTH_TABLES))
