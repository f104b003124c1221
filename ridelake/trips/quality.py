"""Trip data quality checks: profiling, schema drift, and missing, duplicate or late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import utc
from ridelake.functions.json_text import with_json_keys
from ridelake.functions.values import ascii_lower, finite
from ridelake.operators.keyed import union_all
from ridelake.sources.offsets import POSITION_COLUMNS
from ridelake.trips.cleaning import GROUPING_KEY, TRIP_KEY, is_valid, precedence
from ridelake.trips.events import FIELDS, NUMERIC_FIELDS

# Inclusive upper bound of each delay class, in seconds. The lake's freshness target is 15 minutes.
DELAY_CLASSES = {"on_time": 900, "within_hour": 3_600, "within_day": 86_400}


def profile_numeric_columns(bronze: DataFrame) -> DataFrame:
    """Profile missing values, signs and range per numeric bronze column, even for an empty table."""
    names = [field.name for field in NUMERIC_FIELDS]
    unpivoted = bronze.select(F.posexplode(F.array(*names)).alias("place", "raw"))
    value = F.col("value")
    profiles = (
        unpivoted.withColumn("value", finite(F.col("raw")))
        .groupBy("place")
        .agg(
            (F.count("*") - F.count("raw")).alias("null_count"),
            (F.count("raw") - F.count(value)).alias("nan_count"),
            F.count(value).alias("value_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )
    )
    column_lookup = bronze.sparkSession.tvf.posexplode(F.lit(names)).toDF(
        "place", "column_name"
    )
    count_columns = [name for name in profiles.columns if name.endswith("_count")]
    return (
        column_lookup.join(profiles, "place", "left")
        .drop("place")
        .fillna(0, count_columns)
    )


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Classify each top-level field in the log as declared, a case variant or unknown."""
    records = with_json_keys(log, "fields", "kafka_value", allow_nan=True).select(
        *POSITION_COLUMNS, "kafka_key", "kafka_timestamp", "fields"
    )
    # Each producer uses few distinct field sets, so aggregate by field set before exploding.
    field_sets = (
        records.distinct()
        .groupBy("kafka_key", "fields")
        .agg(F.count("*").alias("records"), *_first_and_last_sent())
    )
    field_name = F.col("field_name")
    declared_names = [field.name for field in FIELDS]
    status = (
        F.when(field_name.isin(declared_names), "declared")
        .when(
            ascii_lower(field_name).isin([name.lower() for name in declared_names]),
            "case_variant",
        )
        .otherwise("unknown")
    )
    return (
        field_sets.withColumn("field_name", F.explode("fields"))
        .groupBy(field_name, status.alias("status"))
        .agg(
            F.sum("records").alias("record_count"),
            F.count_distinct("kafka_key").alias("sender_count"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )
    )


def find_duplicate_groups(typed_records: DataFrame) -> DataFrame:
    """Find trips with multiple valid records, showing how they differ and which one silver keeps.

    Partial aggregation precedes every shuffle, so a heavily duplicated trip does not cause skew.
    """
    valid_records = typed_records.filter(is_valid())
    records = valid_records.select(
        *POSITION_COLUMNS, *TRIP_KEY, "kafka_timestamp", "total_amount"
    )
    retained_record = F.struct(
        F.col("kafka_partition").alias("kept_partition"),
        F.col("kafka_offset").alias("kept_offset"),
        F.col("total_amount").alias("kept_total"),
    )
    groups = (
        records.distinct()
        .groupBy(*GROUPING_KEY)
        .agg(
            F.count("*").alias("record_count"),
            # A log has few partitions, so this set stays small even for a heavily duplicated trip.
            F.size(F.collect_set("kafka_partition"))
            .cast("bigint")
            .alias("partition_count"),
            F.count_distinct("total_amount").alias("distinct_totals"),
            *_first_and_last_sent(),
            F.max_by(retained_record, precedence()).alias("kept"),
        )
        .filter(F.col("record_count") > 1)
    )
    metric_columns = groups.drop(*TRIP_KEY, "kept").columns
    return groups.select(*TRIP_KEY, *metric_columns, "kept.*")


def _has_multiple_records() -> Column:
    """Check whether a group has multiple log positions. Rows at the same position count once."""
    partition_varies, offset_varies = (
        F.min(name) != F.max(name) for name in POSITION_COLUMNS
    )
    return partition_varies | offset_varies


def _first_and_last_sent() -> list[Column]:
    sent_at = F.col("kafka_timestamp")
    return [F.min(sent_at).alias("first_sent"), F.max(sent_at).alias("last_sent")]


def unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and dropoff locations that have no zone name, with the reason for each."""
    trip_ends = F.stack(
        F.lit(2), F.lit("pickup"), "pu_location_id", F.lit("dropoff"), "do_location_id"
    ).alias("trip_end", "location_id")
    location_totals = (
        trips.select(trip_ends, "total_amount")
        .groupBy("trip_end", "location_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    reason = (
        F.when(F.isnull("location_id"), "no_id")
        .when(F.isnull("listed"), "not_in_lookup")
        .otherwise("no_name")
    )
    return (
        location_totals.join(
            zones.withColumn("listed", F.lit(True)), "location_id", "left"
        )
        .filter(F.isnull("zone_name"))
        .select(
            "trip_end",
            "location_id",
            reason.alias("reason"),
            "trip_count",
            "total_revenue",
        )
    )


def arrival_delays(typed_records: DataFrame) -> DataFrame:
    """Summarize the delay from dropoff to first arrival in the log, per vendor and delay class."""
    trips = (
        typed_records.filter(is_valid()).groupBy(*TRIP_KEY).agg(*_first_and_last_sent())
    )
    delay = utc.seconds_between("dropoff_datetime", "first_sent")
    delay_class = F.when(delay < 0, "early")
    for name, max_delay in DELAY_CLASSES.items():
        delay_class = delay_class.when(delay <= max_delay, name)
    return trips.groupBy(
        "vendor_id", delay_class.otherwise("later").alias("delay_class")
    ).agg(
        F.count("*").alias("trip_count"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def audit_delivery(typed_file: DataFrame, typed_log: DataFrame) -> DataFrame:
    """Reconcile a trip file with the log, counting trips by delivery status per vendor and day."""
    combined_records = union_all(
        [
            typed_file.select(*TRIP_KEY, F.lit(True).alias("filed")),
            typed_log.select(*TRIP_KEY, *POSITION_COLUMNS),
        ]
    )
    trips = (
        combined_records.dropna(subset=["pickup_datetime", "dropoff_datetime"])
        .groupBy(*TRIP_KEY)
        .agg(
            (F.count("filed") > 0).alias("filed"),
            (F.count("kafka_offset") > 0).alias("logged"),
            _has_multiple_records().alias("resent"),
        )
    )
    in_file, in_log = F.col("filed"), F.col("logged")
    return trips.groupBy(
        "vendor_id", utc.date_of("pickup_datetime").alias("pickup_date")
    ).agg(
        F.count_if(in_file).alias("file_trips"),
        F.count_if(in_file & in_log).alias("delivered"),
        F.count_if(in_file & ~in_log).alias("missing"),
        F.count_if(~in_file).alias("log_only"),
        F.count_if(in_file & F.col("resent")).alias("sent_again"),
    )


def reconcile_layers(
    typed_bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold, per pickup date.

    Each layer is counted independently. In a consistent lake, ``bronze_rows`` is the sum of
    rejected, superseded and silver rows, and ``gold_trips`` equals ``silver_rows``.
    """
    pickup_date = utc.date_of("pickup_datetime").alias("pickup_date")
    bronze_counts = typed_bronze.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("rows"), F.count_if(is_valid()).alias("valid")
    )
    layers = union_all(
        [
            bronze_counts.select(
                pickup_date,
                F.col("rows").alias("bronze_rows"),
                (F.col("rows") - F.col("valid")).alias("rejected_rows"),
                F.greatest(F.col("valid") - 1, F.lit(0)).alias("superseded_rows"),
            ),
            silver.select(pickup_date, F.lit(1).alias("silver_rows")),
            gold.select(
                utc.date_of("pickup_hour").alias("pickup_date"),
                F.lit(1).alias("gold_rows"),
                F.col("trip_count").alias("gold_trips"),
            ),
        ]
    )
    counts = (F.zeroifnull(F.sum(name)).alias(name) for name in layers.columns[1:])
    return layers.groupBy("pickup_date").agg(*counts)
