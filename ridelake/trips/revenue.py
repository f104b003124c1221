"""Trip revenue reports: component breakdown, revenue net of refunds and unexplained amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import date_of
from ridelake.trips.cleaning import GROUPING_KEY, is_valid, precedence

SURCHARGES = (
    "extra",
    "mta_tax",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
CHARGES = ("fare_amount", "tip_amount", "tolls_amount", *SURCHARGES)


def sum_amounts(*columns: str) -> Column:
    """Sum the given amount columns within each row, treating nulls as 0."""
    return sum(map(F.zeroifnull, columns))


def vendor_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate each vendor's daily revenue by payment type and component."""
    return (
        trips.groupBy(
            "vendor_id", date_of("pickup_datetime").alias("pickup_date"), "payment_type"
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(sum_amounts("fare_amount")).alias("fares"),
            F.sum(sum_amounts("tip_amount")).alias("tips"),
            F.sum(sum_amounts("tolls_amount")).alias("tolls"),
            F.sum(sum_amounts(*SURCHARGES)).alias("surcharges"),
            F.sum(sum_amounts("total_amount")).alias("total_revenue"),
        )
        .withColumn("tip_rate", F.try_divide("tips", "fares"))
    )


def net_of_refunds(typed_records: DataFrame) -> DataFrame:
    """Compute each vendor's daily revenue before and after refunds.

    A refund has the same key as its trip, with a negative fare and total. Silver rejects the refund
    and keeps the trip, so gold shows gross revenue. Multiple refunds for a trip are deduplicated
    using silver's precedence. Refunds without a valid trip only count toward ``unmatched_refunds``.
    """
    total = F.col("total_amount")
    is_refund = (F.col("fare_amount") < 0) & (total < 0)
    trips = (
        typed_records.dropna(subset=["pickup_datetime", "dropoff_datetime"])
        .filter(is_valid() | is_refund)
        .groupBy(*GROUPING_KEY)
        .agg(
            F.bool_or(is_valid()).alias("charged"),
            F.max_by(total, F.when(is_valid(), precedence())).alias("charge"),
            F.max_by(-total, F.when(is_refund, precedence())).alias("refund"),
        )
    )
    is_charged = F.col("charged")
    refund = F.col("refund")
    return (
        trips.groupBy("vendor_id", date_of("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count_if(is_charged).alias("trip_count"),
            F.count(F.when(is_charged, refund)).alias("refunded_trips"),
            F.count_if(~is_charged).alias("unmatched_refunds"),
            F.sum(sum_amounts("charge")).alias("gross_revenue"),
            F.zeroifnull(F.sum(F.when(is_charged, refund))).alias("refunds"),
        )
        .withColumn("net_revenue", F.col("gross_revenue") - F.col("refunds"))
    )


def unexplained_amounts(trips: DataFrame) -> DataFrame:
    """Count trips whose total differs from their itemized charges, by vendor and discrepancy.

    A recurring discrepancy indicates a charge that the declared schema omits or names differently.
    """
    gap_cents = F.round((F.col("total_amount") - sum_amounts(*CHARGES)) * 100)
    return (
        trips.withColumn("gap_cents", gap_cents)
        .filter(F.col("gap_cents") != 0)
        .groupBy("vendor_id", "gap_cents")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
