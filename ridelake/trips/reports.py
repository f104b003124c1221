"""Revenue and demand reports on silver trips and gold aggregates.

Window functions run over aggregated data, so window size does not depend on trip volume: a day
has one row per zone, and a zone has one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import utc
from ridelake.functions.utc import HOURS_PER_WEEK
from ridelake.operators.quantiles import approximate_quantiles, exact_median
from ridelake.trips.cleaning import with_pickup_borough


def _revenue_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key: revenue descending, then ``tiebreakers``, then zone with nulls last."""
    # Round to cents so that floating-point summation order does not affect the ranking.
    rounded_revenue = F.round("total_revenue", 2)
    return F.struct(
        -rounded_revenue, *tiebreakers, F.isnull("pickup_zone"), "pickup_zone"
    )


def top_revenue(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gold rows with the highest revenue, numbered by ``revenue_rank``."""
    sort_key = _revenue_sort_key("pickup_hour")
    top_rows = gold.filter(F.isnotnull("total_revenue")).orderBy(sort_key).limit(top_n)
    ranking = F.sort_array(
        F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
    )
    return (
        top_rows.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "entry"))
        .select((F.col("place") + 1).alias("revenue_rank"), "entry.row.*")
    )


def top_zones_daily(gold: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` pickup zones by revenue, with their share of daily revenue."""
    total_fares = F.sum(F.col("avg_fare") * F.col("trip_count"))
    daily_totals = gold.groupBy(
        utc.date_of("pickup_hour").alias("pickup_date"), "pickup_zone"
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        (total_fares / F.sum("trip_count")).alias("avg_fare"),
        F.zeroifnull(F.sum("total_revenue")).alias("total_revenue"),
    )
    day_window = Window.partitionBy("pickup_date")
    return daily_totals.select(
        "pickup_date",
        F.row_number()
        .over(day_window.orderBy(_revenue_sort_key()))
        .alias("revenue_rank"),
        *daily_totals.columns[1:],
        F.try_divide("total_revenue", F.sum("total_revenue").over(day_window)).alias(
            "revenue_share"
        ),
    ).filter(F.col("revenue_rank") <= top_n)


def rolling_demand(gold: DataFrame) -> DataFrame:
    """Compute rolling 24-hour totals per zone and compare each hour with the same hour a week ago."""
    zone_window = Window.partitionBy("pickup_zone").orderBy("hour")
    window_24h = zone_window.rangeBetween(-23, 0)
    prior_week_trips = F.sum("trip_count").over(
        zone_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    return (
        gold.withColumn("hour", utc.hour_number("pickup_hour"))
        .select(
            "pickup_hour",
            "pickup_zone",
            "trip_count",
            F.sum("trip_count").over(window_24h).alias("trips_24h"),
            F.zeroifnull(F.sum("total_revenue").over(window_24h)).alias("revenue_24h"),
            F.zeroifnull(prior_week_trips).alias("trips_week_before"),
        )
        .withColumn("week_ratio", F.try_divide("trip_count", "trips_week_before"))
    )


def borough_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by day and borough, by day, by borough and overall, labeled by ``grain``."""
    daily_totals = (
        with_pickup_borough(trips, zones)
        .groupBy(utc.date_of("pickup_datetime").alias("pickup_date"), "borough")
        .agg(*_partial_totals())
    )
    grain = F.lit(["day_borough", "day", "borough", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = daily_totals.cube("pickup_date", "borough").agg(
        grain.alias("grain"), *_final_totals()
    )
    return cube.select("grain", *cube.drop("grain").columns)


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute totals, exact median duration and reverse-direction trip count per pair of zones."""
    route_keys = ["pickup_zone", "dropoff_zone"]
    duration = utc.seconds_between("pickup_datetime", "dropoff_datetime")
    histogram = trips.groupBy(
        *route_keys, F.when(duration > 0, duration).alias("seconds")
    ).agg(*_partial_totals())
    routes = exact_median(histogram, route_keys, "seconds", "trips", *_final_totals())
    bidirectional_trips = F.sum("trip_count").over(
        Window.partitionBy(F.sort_array(F.array(*route_keys)))
    )
    outbound_trips = F.when(F.equal_null(*route_keys), 0).otherwise(F.col("trip_count"))
    return routes.withColumnRenamed("median", "median_seconds").withColumn(
        "return_trips", bidirectional_trips - outbound_trips
    )


def _partial_totals() -> list[Column]:
    """Return partial aggregates for ``_final_totals`` to roll up into gold metrics at any grain."""
    return [
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"),
        F.sum("total_amount").alias("revenue"),
    ]


def _final_totals() -> list[Column]:
    return [
        F.sum("trips").alias("trip_count"),
        (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
        (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
        F.sum("revenue").alias("total_revenue"),
    ]


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per pickup zone."""
    return trips.groupBy("pickup_zone").agg(
        F.count("*").alias("trip_count"),
        *approximate_quantiles(
            "fare_amount", fare_p50=0.5, fare_p90=0.9, fare_p99=0.99
        ),
    )
