"""Model tests covering holdout accuracy, injected anomalies and degenerate input."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import cache
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.functions.utc import timestamp_literal
from ridelake.models import anomalies, fares, queries
from ridelake.models.clusters import cluster_locations
from ridelake.models.forecast import forecast_week
from ridelake.plain_sql import load_statement
from ridelake.sources.inputs import InputFolder
from ridelake.trips.cleaning import TRIP_KEY, extract_clean_trips
from ridelake.trips.queries import derive_gold
from tests.support.brute_force import exact_page_rank
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    records,
    rows,
    run_sql,
)
from tests.support.records import log_rows, make_trip_event

TRAIN_TEST_CUTOFF = datetime(2025, 3, 24)
WEEK = timedelta(weeks=1)


@cache
def silver_trips(folder) -> list[dict]:
    return records(run_sql(load_statement("trip_silver"), folder))


def metered(number: int, day: int = 10, minutes: float | None = None, **fields) -> str:
    """Build a synthetic trip for vendor ``number``; the default fare is 3 + 2/mile + 0.5/minute."""
    miles = 2 + number % 5 + number % 3 / 10
    minutes = 4 * miles + number % 4 if minutes is None else minutes
    pickup = datetime(2025, 3, day, number % 24)
    fare = fields.pop("fare_amount", 3 + 2 * miles + 0.5 * minutes)
    defaults = {
        "trip_distance": miles,
        "DOLocationID": number % 5,
        "total_amount": fare,
    }
    timestamps = (pickup, pickup + timedelta(seconds=round(60 * minutes)))
    fields = {
        **defaults,
        "VendorID": number,
        "fare_amount": fare,
        "tip_amount": 0,
        **fields,
    }
    return make_trip_event(*(ts.isoformat() for ts in timestamps), **fields)


def make_trips_df(spark, *events):
    return extract_clean_trips(log_rows(spark, *events), *anomalies.REQUIRED_COLUMNS)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scale(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.fare_model,
        queries.anomaly_scores,
        queries.demand_forecast,
        queries.demand_clusters,
        queries.flow_rank,
    ],
)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, query, awkward, empty
):
    result_df = query(spark, awkward)
    numeric_rows = rows(
        result_df.select(
            *(name for name, dtype in result_df.dtypes if dtype == "double")
        )
    )
    assert numeric_rows and all(
        math.isfinite(value) for row in numeric_rows for value in row
    )
    empty_result_df = query(spark, empty)
    assert (empty_result_df.dtypes, rows(empty_result_df)) == (result_df.dtypes, [])


def test_fare_holdout_error_is_at_most_a_quarter_of_median_baseline(spark, scale):
    trips = silver_trips(scale)
    median_fare = median(
        row["fare_amount"]
        for row in trips
        if row["pickup_datetime"] < TRAIN_TEST_CUTOFF
    )
    holdout_trips = (
        row for row in trips if row["pickup_datetime"] >= TRAIN_TEST_CUTOFF
    )
    scored = rows(queries.fare_model(spark, scale))
    columns = [*TRIP_KEY, "fare_amount"]
    assert Counter(row[:-1] for row in scored) == Counter(
        tuple(map(t.get, columns)) for t in holdout_trips
    )
    median_error = median(abs(fare - predicted) for *_, fare, predicted in scored)
    assert median_error <= median(abs(fare - median_fare) for *_, fare, _ in scored) / 4


def test_fare_model_recovers_tariffs_despite_fare_and_distance_outliers(spark):
    training_events = [
        *(metered(n, RatecodeID=1) for n in range(200)),
        *(metered(n, RatecodeID=2, fare_amount=58) for n in range(200, 230)),
        *(metered(n, RatecodeID=1, fare_amount=999) for n in range(230, 236)),
        metered(236, RatecodeID=1, trip_distance=90_000),
    ]
    holdout_events = [
        metered(0, day=25, RatecodeID=1, fare_amount=500),
        metered(15, day=25, RatecodeID=None),
        metered(30, day=25, RatecodeID=77),
        metered(45, day=25, RatecodeID=2),
    ]
    scored_df = fares.score_holdout_trips(
        make_trips_df(spark, *training_events, *holdout_events), TRAIN_TEST_CUTOFF
    )
    assert [row[-1] for row in rows(scored_df)] == pytest.approx(
        [11, 12.5, 12, 58], abs=0.1
    )


def test_each_of_forty_rate_codes_has_own_tariff_and_anomaly_baseline(spark):
    def make_flat_fare_trip(number: int, day: int = 10) -> str:
        rate_code = number % 40
        fare = 20 + rate_code
        tip = (20 + rate_code) * (rate_code == 39)
        amounts = {
            "fare_amount": fare,
            "tip_amount": 3 * tip,
            "total_amount": fare + 3 * tip,
        }
        return metered(number, day, RatecodeID=rate_code, **amounts)

    trips_df = make_trips_df(
        spark,
        *map(make_flat_fare_trip, range(2_000)),
        *(make_flat_fare_trip(n, day=25) for n in range(40)),
    ).cache()
    predicted = [
        row[-1] for row in rows(fares.score_holdout_trips(trips_df, TRAIN_TEST_CUTOFF))
    ]
    assert predicted == pytest.approx(range(20, 60), abs=0.1)
    assert anomalies.compute_anomaly_scores(trips_df).filter("is_anomaly").isEmpty()


def test_distance_outlier_is_flagged_on_route_with_two_trips(spark):
    rare_route = {"PULocationID": 77, "DOLocationID": 78}
    outlier = metered(
        301, trip_distance=400, minutes=1_600, fare_amount=19, **rare_route
    )
    trips_df = make_trips_df(
        spark, *map(metered, range(300)), metered(302, **rare_route), outlier
    )
    flagged_df = (
        anomalies.compute_anomaly_scores(trips_df)
        .filter("is_anomaly")
        .select("vendor_id", "main_signal")
    )
    assert rows(flagged_df) == [(301, "distance")]


def test_fare_model_handles_empty_training_set_or_single_zero_fare_trip(spark):
    holdout_trip = metered(1, day=25, trip_distance=1e300)
    zero_fare_trip = metered(0, minutes=-5, fare_amount=0)
    assert (
        rows(
            fares.score_holdout_trips(
                make_trips_df(spark, holdout_trip), TRAIN_TEST_CUTOFF
            )
        )[0][-1]
        is None
    )
    assert (
        rows(
            fares.score_holdout_trips(
                make_trips_df(spark, zero_fare_trip, holdout_trip), TRAIN_TEST_CUTOFF
            )
        )[0][-1]
        == 0
    )


def test_flags_only_injected_anomalies_and_reports_main_signal(spark):
    outliers_by_signal = {
        "distance": metered(300, trip_distance=40, minutes=160, fare_amount=11),
        "duration": metered(301, minutes=-7, fare_amount=14),
        "fare": metered(302, fare_amount=999),
        "tip": metered(303, tip_amount=400, total_amount=424),
        "total": metered(304, total_amount=-30),
    }
    normal_trips = [*map(metered, range(300)), metered(305, total_amount=None)]
    trips_df = make_trips_df(spark, *normal_trips, *outliers_by_signal.values())
    scores_df = anomalies.compute_anomaly_scores(trips_df)
    assert scores_df.count() == 306
    flagged_df = scores_df.filter("is_anomaly").select("vendor_id", "main_signal")
    assert rows(flagged_df) == list(enumerate(outliers_by_signal, start=300))


def test_high_variance_rate_code_is_scored_against_own_baseline(spark):
    negotiated_trips = (
        metered(n, RatecodeID=5, fare_amount=5 * (1 + n % 11)) for n in range(400, 520)
    )
    outlier = metered(999, RatecodeID=1, trip_distance=1e300, total_amount=-1e300)
    trips_df = make_trips_df(
        spark,
        *(metered(n, RatecodeID=1) for n in range(400)),
        *negotiated_trips,
        outlier,
    )
    flagged_df = anomalies.compute_anomaly_scores(trips_df).filter("is_anomaly")
    ((vendor_id, score),) = rows(flagged_df.select("vendor_id", "anomaly_score"))
    assert vendor_id == 999 and math.isfinite(score)


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, scale):
    trip_counts = {
        row[:2]: row[2] for row in rows(run_sql(load_statement("trip_gold"), scale))
    }
    zones = {
        zone
        for hour, zone in trip_counts
        if hour < TRAIN_TEST_CUTOFF and zone is not None
    }
    forecast = rows(queries.demand_forecast(spark, scale))
    hours = [TRAIN_TEST_CUTOFF + timedelta(hours=n) for n in range(168)]
    assert [row[:3] for row in forecast] == [
        (zone, hour, trip_counts.get((hour, zone), 0))
        for zone in sorted(zones)
        for hour in hours
    ]
    _, _, actual, predicted = map(np.array, zip(*forecast))
    last_week = np.array(
        [trip_counts.get((hour - WEEK, zone), 0) for zone, hour, *_ in forecast]
    )
    assert predicted.min() >= 0
    assert np.sum((predicted - actual) ** 2) < np.sum((last_week - actual) ** 2)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_forecast_includes_old_history_and_low_demand_days(spark):
    hours = [
        TRAIN_TEST_CUTOFF - 30 * WEEK,
        TRAIN_TEST_CUTOFF - WEEK,
        TRAIN_TEST_CUTOFF - timedelta(days=6),
    ]
    gold_df = make_dataframe(
        spark,
        pickup_hour=[hour.replace(tzinfo=timezone.utc) for hour in hours],
        pickup_zone=["Old", "Busy", "Quiet"],
        trip_count=[36_950, 1_000, 1],
    )
    weekly_totals = dict(
        rows(
            forecast_week(gold_df, TRAIN_TEST_CUTOFF)
            .groupBy("pickup_zone")
            .sum("forecast_trips")
        )
    )
    # Each day's forecast is the zone's decay-weighted trip count divided by the total weight of observed days.
    w_old, w_busy, w_quiet = (0.5 ** (days / 28) for days in (210, 7, 6))
    weighted_trips = {"Old": 36_950 * w_old, "Busy": 1_000 * w_busy, "Quiet": w_quiet}
    assert weekly_totals == pytest.approx(
        {z: 7 * n / (w_old + w_busy + w_quiet) for z, n in weighted_trips.items()}
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, generated):
    gold_df = derive_gold(InputFolder(spark, generated))
    forecasts = (
        forecast_week(input_df, TRAIN_TEST_CUTOFF).drop("actual_trips")
        for input_df in (
            gold_df,
            gold_df.filter(F.col("pickup_hour") < timestamp_literal(TRAIN_TEST_CUTOFF)),
        )
    )
    assert_same_rows(*forecasts)


def test_every_location_is_assigned_to_nearest_centroid(spark, scale):
    trips = [row for row in silver_trips(scale) if row["pu_location_id"] is not None]
    hourly_counts = Counter(
        (row["pu_location_id"], row["pickup_datetime"].hour) for row in trips
    )
    locations, counts, clusters, reported_distances = zip(
        *rows(queries.demand_clusters(spark, scale))
    )
    assert dict(zip(locations, counts)) == Counter(
        row["pu_location_id"] for row in trips
    )
    assert set(clusters) == {0, 1, 2, 3}

    profiles = np.array(
        [
            [hourly_counts[location, hour] for hour in range(24)]
            for location in locations
        ]
    )
    profiles = profiles / profiles.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[np.equal(clusters, c)].mean(axis=0) for c in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(locations)), clusters]
    assert reported_distances == pytest.approx(assigned_distances, abs=1e-6)
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-6)
    if len(trips) >= 50_000:
        assert (
            np.sum(assigned_distances**2)
            <= np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2
        )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_up_to_four_distinct_profiles_get_separate_clusters(spark, kinds):
    events = (
        make_trip_event(f"2025-03-10T0{min(n, kinds - 1)}:00:00", PULocationID=n)
        for n in range(40)
    )
    clustered = records(cluster_locations(make_trips_df(spark, *events)))
    assert {row["cluster_id"] for row in clustered} == set(range(kinds))
    assert max(row["centre_distance"] for row in clustered) == pytest.approx(0)


def test_flow_rank_matches_exact_page_rank_within_tolerance(spark, scale):
    edges = (
        (row["pu_location_id"], row["do_location_id"]) for row in silver_trips(scale)
    )
    exact_ranks = exact_page_rank(Counter(edge for edge in edges if None not in edge))
    zone_names = dict(
        rows(run_sql("SELECT location_id, zone_name FROM zone_lookup", scale))
    )
    ranked = rows(queries.flow_rank(spark, scale))
    assert [row[:2] for row in ranked] == [
        (location, zone_names.get(location)) for location in exact_ranks
    ]
    assert [row[2] for row in ranked] == pytest.approx(
        list(exact_ranks.values()), rel=1e-3
    )
    assert sum(row[2] for row in ranked) == pytest.approx(1)
