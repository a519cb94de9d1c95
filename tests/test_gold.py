"""Tests for gold-layer data quality checks and the query plans of fact tables and reports."""

import pytest

from farehouse.functions.paths import with_file_month_partitions
from farehouse.gold.dimensions import build_zone_version_dimension
from farehouse.gold.facts import trips_with_zone
from farehouse.gold.star import build_zone_dimension
from farehouse.quality.gates import QualityError, require_resolvable
from farehouse.reports.queries import monthly_revenue
from farehouse.session import create_small_df
from farehouse.silver.zones import build_initial_versions, zone_history
from tests.datasets import frame, collect_sorted_rows, make_trip, make_zone
from tests.running import get_query_plan

ZONES = [
    make_zone(1, "West"),
    make_zone(2, "East"),
    make_zone(2, "South", delivered="2025-07-01"),
]


def test_fact_joins_pickup_or_dropoff_zone_without_shuffling_trips(spark):
    trips_df = with_file_month_partitions(
        frame(
            spark, "trips", [make_trip(), make_trip(pulocationid=9, dolocationid=None)]
        )
    )
    history_df = zone_history(frame(spark, "zone_updates", ZONES))
    pickup_df = trips_with_zone(trips_df, history_df)
    dropoff_df = trips_with_zone(trips_df, history_df, "dolocationid")
    assert collect_sorted_rows(pickup_df, "location_id", "borough") == [
        (None, None),
        (1, "West"),
    ]
    assert collect_sorted_rows(dropoff_df, "location_id", "borough") == [
        (None, None),
        (2, "South"),
    ]
    assert "ENSURE_REQUIREMENTS" not in get_query_plan(pickup_df)


def test_duplicate_current_zone_versions_block_gold_write(spark, warehouse):
    history_df = build_initial_versions(
        frame(spark, "zone_lookup", [make_zone(1), make_zone(1, "East")])
    )
    with pytest.raises(QualityError, match="location_id is repeated"):
        trips_with_zone(
            with_file_month_partitions(frame(spark, "trips", [make_trip()])), history_df
        )
    with pytest.raises(QualityError, match="location_id is repeated"):
        build_zone_dimension(history_df, warehouse)
    assert not warehouse.table("gold.dim_zone").exists()


@pytest.mark.parametrize("keys", [[1], [1, 2, 2]])
def test_foreign_key_must_match_exactly_one_dimension_row(spark, keys):
    def check_foreign_keys(dimension_keys):
        dimension_df = create_small_df(
            spark, [(key,) for key in dimension_keys], "zone_sk long"
        )
        fact_df = create_small_df(spark, [(1, -1), (1, 2)], "start long, finish long")
        require_resolvable(fact_df, {("start", "finish"): dimension_df}, exempt=-1)

    check_foreign_keys([1, 2, 3])
    with pytest.raises(QualityError):
        check_foreign_keys(keys)


def test_version_surrogate_keys_are_stable_across_deliveries(spark):
    def collect_version_keys(deliveries):
        dimension_df = build_zone_version_dimension(
            zone_history(frame(spark, "zone_updates", deliveries))
        )
        return collect_sorted_rows(
            dimension_df, "zone_version_sk", "location_id", "borough"
        )

    later_delivery = [
        make_zone(0, delivered="2025-08-01"),
        make_zone(1, delivered="2025-08-01"),
    ]
    assert collect_version_keys(ZONES + later_delivery) == [
        *collect_version_keys(ZONES),
        (4, 0, "North"),
        (5, 1, "North"),
    ]


def test_monthly_revenue_prunes_columns_and_sorts_by_month_descending(
    spark, small_data
):
    report_df = monthly_revenue(spark, small_data)
    plan = get_query_plan(report_df)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)]" in plan
    assert (
        "struct<tpep_pickup_datetime:timestamp,trip_distance:double,pulocationid:bigint,fare_amount:double>"
        in plan
    )
    months = [row.year_month for row in report_df.collect()]
    assert months == sorted(months, reverse=True)
