"""Tests for graph algorithms and models on small synthetic inputs with known results."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from farehouse.models.anomalies import score_anomalies
from farehouse.models.durations import predict_durations
from farehouse.models.forecast import forecast_pickups
from farehouse.models.tariffs import fit_tariffs
from farehouse.models.tips import predict_tips
from farehouse.network.communities import find_service_districts
from farehouse.network.islands import connected_components
from farehouse.network.travel_times import shortest_paths
from farehouse.session import create_small_df
from tests.datasets import parse_utc, frame, collect_sorted_rows, make_trip
from tests.running import recorded_writes


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(3000)
        .filter("id <> 999")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("group").count(), "count"
    ) == [(1000,), (2001,)]


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (1, 3, 5),
        (3, 4, 2),
        (1, 4, 4),
        (4, 1, 1),
        (5, 1, 1),
    ]
    paths_df = shortest_paths(
        create_small_df(spark, edges, "source long, target long, cost long"),
        spark.sql("SELECT 1L node"),
    )
    assert collect_sorted_rows(paths_df) == [(1, 0, 0), (2, 1, 1), (3, 2, 2), (4, 4, 1)]


def test_long_path_needs_far_fewer_checkpoints_than_hops(spark):
    chain_df = spark.range(20).selectExpr(
        "id AS source", "id + 1 AS target", "2L AS cost"
    )
    with recorded_writes() as write_plans:
        paths_df = shortest_paths(chain_df, spark.sql("SELECT 0L node"))
    assert (
        collect_sorted_rows(paths_df) == [(node, 2 * node, node) for node in range(21)]
        and len(write_plans) <= 4
    )


def test_community_detection_accepts_small_modularity_gain(spark):
    routes = (
        [(0, 1), (2, 3)] * 500
        + [(node, node + 1) for node in range(10, 17)]
        + [(10, 11), (16, 17)]
    )
    trips_df = frame(
        spark,
        "trips",
        [
            make_trip(pulocationid=source, dolocationid=target)
            for source, target in routes
        ],
    )
    assert collect_sorted_rows(
        find_service_districts(trips_df).select("community_id").distinct()
    ) == [(0,), (2,), (10,)]


def test_two_cliques_with_one_bridge_form_two_districts(spark):
    routes = [
        *combinations(range(5), 2),
        *combinations(range(10, 15), 2),
        (4, 10),
        (7, 7),
    ]
    trips_df = frame(
        spark,
        "trips",
        [
            make_trip(pulocationid=source, dolocationid=target)
            for source, target in routes
        ],
    )
    districts_df = find_service_districts(trips_df)
    assert (
        collect_sorted_rows(districts_df, "community_id", "community_size")
        == [(0, 5)] * 5 + [(10, 5)] * 5
    )


def test_fit_tariffs_recovers_exact_coefficients_and_skips_collinear_input(spark):
    trip_specs = [
        (1, miles, minutes) for miles in range(1, 7) for minutes in range(5, 11)
    ]
    trip_specs += [(2, miles, 3 * miles) for miles in range(1, 41)]
    trips = [
        make_trip(
            seconds=60 * minutes,
            ratecodeid=rate_code,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for rate_code, miles, minutes in trip_specs
    ]
    assert collect_sorted_rows(fit_tariffs(frame(spark, "trips", trips))) == [
        pytest.approx((1, 36, 3, 2.5, 0.5, 0))
    ]


def test_predictions_have_no_target_leakage(spark):
    training_trips = [
        make_trip(seconds=200 * miles, trip_distance=miles, tip_amount=miles % 2)
        for miles in range(1, 21)
    ] * 3
    holdout_trips = [
        make_trip("2026-05-12 08:00", seconds, tip_amount=tip, vendorid=None)
        for seconds, tip in [(99, 0), (9999, 5)]
    ]
    trips_df = frame(spark, "trips", training_trips + holdout_trips)
    cutoff = parse_utc("2026-01-01")
    assert (
        collect_sorted_rows(predict_durations(trips_df, cutoff), "predicted_seconds")
        == [pytest.approx((400,), rel=0.1)] * 2
    )
    assert (
        collect_sorted_rows(predict_tips(trips_df, cutoff), "tip_probability")
        == [pytest.approx((0.5,), abs=0.01)] * 2
    )


def test_tip_probabilities_are_calibrated_when_most_trips_are_identical(spark):
    def make_skewed_trips(pickup_time: str) -> list[dict]:
        return [make_trip(pickup_time, tip_amount=2.0)] * 3000 + [
            make_trip(pickup_time, pulocationid=2 + n % 200) for n in range(1000)
        ]

    scored_df = predict_tips(
        frame(
            spark,
            "trips",
            make_skewed_trips("2025-06-10") + make_skewed_trips("2026-06-10"),
        ),
        parse_utc("2026-01-01"),
    )
    assert scored_df.selectExpr("avg(tip_probability)").first()[0] == pytest.approx(
        0.75, abs=0.005
    )


def test_forecast_trains_on_full_history(spark):
    forecast_start = date(2026, 5, 4)
    daily_pickups = dict.fromkeys(range(-260, -190), 14) | dict.fromkeys(
        range(-28, 0), 10
    )
    trips = [
        make_trip(f"{forecast_start + timedelta(day_offset)}")
        for day_offset, count in daily_pickups.items()
        for _ in range(count)
    ]
    assert (
        10.2
        < forecast_pickups(frame(spark, "trips", trips), forecast_start, days=1)
        .first()
        .forecast_trips
        < 11
    )


def test_forecast_is_unaffected_by_missing_month_outlier_or_future_data(spark):
    forecast_start = date(2026, 5, 4)
    daily_pickups = {
        day_offset: 10 for day_offset in range(-100, 0) if not -60 <= day_offset < -30
    } | {-7: 200, 0: 500}
    trips = [
        make_trip(f"{forecast_start + timedelta(day_offset)}")
        for day_offset, count in daily_pickups.items()
        for _ in range(count)
    ]
    forecast_df = forecast_pickups(frame(spark, "trips", trips), forecast_start, days=2)
    assert collect_sorted_rows(
        forecast_df, "actual_trips", "baseline_trips", "forecast_trips"
    ) == [(0, 10, 10), (500, 57.5, 10)]


def test_flags_each_anomaly_type_with_reason_and_ignores_normal_trips(spark):
    rng = random.Random(4)
    fares = [round(rng.uniform(9, 11), 2) for _ in range(200)]
    normal_trips = [
        make_trip(seconds=rng.uniform(500, 700), fare_amount=fare, total_amount=fare)
        for fare in fares
    ]
    overrides_by_reason = {
        "fare_for_distance": {"fare_amount": 300.0, "total_amount": 300.0},
        "time_for_distance": {"seconds": 2},
        "tip_for_fare": {"tip_amount": 90.0, "total_amount": 100.0},
        "total_for_charges": {"total_amount": 100.0},
    }
    anomalous_trips = [
        make_trip(file_path=reason, **overrides)
        for reason, overrides in overrides_by_reason.items()
    ]
    scored_df = score_anomalies(
        frame(
            spark,
            "trips",
            [
                *normal_trips,
                *anomalous_trips,
                make_trip(fare_amount=-10.0, total_amount=-10.0),
            ],
        )
    )
    assert collect_sorted_rows(
        scored_df.filter("is_anomaly"), "file_path", "main_reason"
    ) == [(reason, reason) for reason in overrides_by_reason]
