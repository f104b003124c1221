"""Entry points for running the trip pipeline's jobs and reports on a folder of input tables.

Each entry point takes a Spark session and the input folder. Jobs that write tables use a new
scratch lake; reports derive the trips they need directly from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.cdc.envelope import parse_changes
from ridelake.cdc.source_tables import DRIVERS
from ridelake.functions.utc import date_of
from ridelake.session import checkpoint, get_shared_folder
from ridelake.sources.inputs import TRIP_LOG, InputFolder
from ridelake.sources.logs import FileLog
from ridelake.sources.offsets import (
    POSITION_COLUMNS,
    is_at_or_below_watermark,
    deduplicate_records,
)
from ridelake.storage.lake import Lake
from ridelake.trips import (
    bronze,
    events,
    gold,
    publish,
    quality,
    reports,
    revenue,
    silver,
    supply,
)
from ridelake.trips.cleaning import (
    VALIDATED_COLUMNS,
    TRIP_KEY,
    clean_trips,
    extract_clean_trips,
    cast_trip_fields,
    parse_typed_records,
    with_zone_names,
)
from ridelake.trips.recovery import replay_rejects


def derive_trips(inputs: InputFolder, *columns: str) -> DataFrame:
    """Extract clean trips from the log with the trip key, validated columns and ``columns``."""
    return extract_clean_trips(inputs.records(TRIP_LOG), *columns)


def derive_gold(inputs: InputFolder) -> DataFrame:
    """Compute the gold aggregates directly from the trip log."""
    trips = with_zone_names(
        derive_trips(inputs, "total_amount"), inputs.zones(), ["pickup"]
    )
    return gold.aggregate_hourly_totals(trips)


def _read_trip_log(spark: SparkSession, folder: str) -> DataFrame:
    return InputFolder(spark, folder).records(TRIP_LOG)


def _read_trip_file(inputs: InputFolder) -> DataFrame:
    return events.read_trip_file(inputs.spark, inputs.path("trip_records"))


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trip file to a new log and return its events with selected fields parsed."""
    log = FileLog(spark, get_shared_folder(spark, "log"))
    publish.publish_file(InputFolder(spark, folder).path("trip_records"), log)
    schema = """
        tpep_pickup_datetime string, tpep_dropoff_datetime string,
        PULocationID bigint, DOLocationID bigint, total_amount double
    """
    aliases = (
        "pickup_text",
        "dropoff_text",
        "pu_location_id",
        "do_location_id",
        "total_amount",
    )
    parsed_fields = F.inline(F.array(F.from_json("kafka_value", schema))).alias(
        *aliases
    )
    return log.read().select("kafka_key", "kafka_value", parsed_fields)


def silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trip log into bronze, merge it into silver and return the stored trips."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    bronze.land(lake, inputs.log(TRIP_LOG).read())
    silver.catch_up(lake, inputs.zones())
    return silver.silver_table(lake).read()


def gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trip log into silver, build gold from it and return the stored totals."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    silver.merge(lake, inputs.log(TRIP_LOG).read(), inputs.zones())
    gold.refresh(lake)
    return gold.gold_table(lake).read()


def gold_refresh_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold up to the offset watermarks, then load the rest and flag the refreshed days."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    records = inputs.log(TRIP_LOG).read()
    zones = inputs.zones()
    in_initial_load = is_at_or_below_watermark(inputs.marks()[TRIP_LOG])
    silver.merge(lake, records.filter(in_initial_load), zones)
    gold.refresh(lake)
    silver.merge(lake, records.filter(~in_initial_load), zones)
    is_refreshed = date_of("pickup_hour").cast("string").isin(gold.refresh(lake))
    return gold.gold_table(lake).read().withColumn("refreshed", is_refreshed)


def file_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the log, backfill missing trips from the file and label each by origin."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    zones = inputs.zones()
    silver.merge(lake, inputs.log(TRIP_LOG).read(), zones)
    silver.backfill(lake, _read_trip_file(inputs), zones)
    origin = F.when(F.isnull("kafka_offset"), "file").otherwise("log").alias("origin")
    output_columns = (
        "trip_distance",
        "fare_amount",
        "total_amount",
        "pickup_zone",
        "dropoff_zone",
    )
    return silver.silver_table(lake).read().select(*TRIP_KEY, *output_columns, origin)


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine trip events that fail validation and return them with their rejection reason."""
    records = InputFolder(spark, folder).log(TRIP_LOG).read()
    return bronze.quarantine_rejects(Lake.scratch(spark), records).records()


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and the quarantine, replay the rejected records and return their outcomes."""
    inputs = InputFolder(spark, folder)
    lake = Lake.scratch(spark)
    records = inputs.log(TRIP_LOG).read()
    zones = inputs.zones()
    silver.merge(lake, records, zones)
    bronze.quarantine_rejects(lake, records)
    return replay_rejects(lake, zones).read()


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every numeric trip field before any cleaning."""
    records = deduplicate_records(InputFolder(spark, folder).log(TRIP_LOG).read())
    return quality.profile_numeric_columns(events.to_bronze(records))


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields that producers send, including those missing from the declared schema."""
    return quality.detect_schema_drift(_read_trip_log(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List the trips that were sent more than once, and which record silver keeps."""
    return quality.find_duplicate_groups(
        parse_typed_records(_read_trip_log(spark, folder), "total_amount")
    )


def unmatched_zones(spark: SparkSession, folder: str) -> DataFrame:
    """List the locations without a zone name, with the trips and revenue affected."""
    inputs = InputFolder(spark, folder)
    return quality.unmatched_locations(
        derive_trips(inputs, "total_amount"), inputs.zones()
    )


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late each vendor's trips reach the log."""
    return quality.arrival_delays(parse_typed_records(_read_trip_log(spark, folder)))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the trip file with the log, per vendor and day."""
    typed_file = cast_trip_fields(_read_trip_file(InputFolder(spark, folder)))
    return quality.audit_delivery(
        typed_file, parse_typed_records(_read_trip_log(spark, folder))
    )


def layer_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold, per pickup date."""
    typed_records = parse_typed_records(_read_trip_log(spark, folder), "total_amount")
    projected = typed_records.select(
        *TRIP_KEY, *VALIDATED_COLUMNS, "total_amount", *POSITION_COLUMNS
    )
    records = checkpoint(projected.distinct())
    trips = clean_trips(records)
    zones = InputFolder(spark, folder).zones()
    totals = gold.aggregate_hourly_totals(with_zone_names(trips, zones, ["pickup"]))
    return quality.reconcile_layers(records, trips, totals)


def top_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten (hour, zone) pairs with the highest revenue."""
    return reports.top_revenue(derive_gold(InputFolder(spark, folder)))


def top_zones_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's top five pickup zones by revenue."""
    return reports.top_zones_daily(derive_gold(InputFolder(spark, folder)))


def rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly demand per zone with rolling 24-hour totals and a week-over-week ratio."""
    return reports.rolling_demand(derive_gold(InputFolder(spark, folder)))


def borough_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report trips and revenue per day and borough, with subtotals and a grand total."""
    inputs = InputFolder(spark, folder)
    return reports.borough_rollup(derive_trips(inputs, "total_amount"), inputs.zones())


def route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the traffic between every pair of zones."""
    inputs = InputFolder(spark, folder)
    trips = derive_trips(inputs, "total_amount")
    return reports.route_matrix(with_zone_names(trips, inputs.zones()))


def vendor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Break each vendor's daily revenue down by payment type and component."""
    columns = ("payment_type", "total_amount", *revenue.CHARGES)
    return revenue.vendor_revenue(derive_trips(InputFolder(spark, folder), *columns))


def net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily net revenue per vendor, matching the refunds silver rejects to their trips."""
    return revenue.net_of_refunds(
        parse_typed_records(_read_trip_log(spark, folder), "total_amount")
    )


def unexplained_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the amounts in each vendor's totals that no declared field accounts for."""
    trips = derive_trips(InputFolder(spark, folder), "total_amount", *revenue.CHARGES)
    return revenue.unexplained_amounts(trips)


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per pickup zone."""
    inputs = InputFolder(spark, folder)
    trips = with_zone_names(derive_trips(inputs), inputs.zones(), ["pickup"])
    return reports.fare_quantiles(trips)


def supply_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly trip counts with active drivers in each borough."""
    inputs = InputFolder(spark, folder)
    changes = parse_changes(inputs.log(DRIVERS.log_name).read())
    return supply.supply_and_demand(derive_trips(inputs), inputs.zones(), changes)
