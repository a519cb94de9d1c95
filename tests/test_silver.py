"""Tests for silver trips and the SCD Type 2 zone history: idempotency, failure recovery and incremental loads."""

import pytest

from farehouse.bronze.trips import to_bronze
from farehouse.bronze.zones import to_bronze_zone
from farehouse.operators.history import find_history_violations
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.silver.corrections import insert_new_trips, upsert_corrections
from farehouse.silver.trips import append_trips, clean_trips, sync_months, to_silver
from farehouse.silver.zones import (
    build_initial_versions,
    merge_deliveries,
    zone_history,
)
from farehouse.sinks.table import Table
from tests.datasets import (
    parse_utc,
    list_data_files,
    frame,
    collect_sorted_rows,
    make_trip,
    make_zone,
)
from tests.running import stopped_before_move

JUNE = "2025-06-01"
JULY = "2025-07-01"
AUGUST = "2025-08-01"


@pytest.fixture
def bronze_rows(spark):
    return lambda *trips, ingestion_time=JUNE: to_bronze(
        frame(spark, "trips", trips).coalesce(1), parse_utc(ingestion_time)
    )


@pytest.fixture
def bronze(spark, tmp_path):
    return Table(spark, tmp_path / "bronze")


@pytest.fixture
def silver(spark, tmp_path):
    return Table(spark, tmp_path / "silver")


@pytest.fixture
def history(spark, tmp_path):
    return Table(spark, tmp_path / "history")


@pytest.fixture
def rejects(spark, tmp_path):
    return Table(spark, tmp_path / "rejects")


def test_append_adds_bronze_rows_unless_load_id_was_already_processed(
    warehouse, silver, bronze_rows
):
    bronze = warehouse.bronze_trips
    bronze.replace(bronze_rows(make_trip()), MONTH_PARTITIONS)
    append_trips(bronze.name, silver)
    initial_files = list_data_files(silver)
    bronze.replace(bronze_rows(make_trip(), ingestion_time=JULY), MONTH_PARTITIONS)
    for _ in range(2):
        append_trips(bronze.name, silver, load_id="july")
    (first_ingested_at, first_hash), (second_ingested_at, second_hash) = (
        collect_sorted_rows(silver.read(), "ingestion_date", "row_hash")
    )
    assert (first_ingested_at, second_ingested_at, first_hash) == (
        parse_utc(JUNE),
        parse_utc(JULY),
        second_hash,
    )
    assert initial_files < list_data_files(silver)


def test_row_hash_includes_new_bronze_columns(bronze_rows):
    bronze_df = bronze_rows(make_trip())
    assert (
        to_silver(bronze_df).first().row_hash
        != to_silver(bronze_df.selectExpr("*", "1 AS new_charge")).first().row_hash
    )


def test_sync_rewrites_only_changed_and_removed_partitions(bronze, silver, bronze_rows):
    bronze.replace(
        bronze_rows(
            make_trip(), make_trip(month="2025-07"), make_trip(month="2025-08")
        ),
        MONTH_PARTITIONS,
    )
    assert len(sync_months(bronze, silver)) == 3
    june_files = list_data_files(silver, "year=2025/month=06")
    corrected_df = bronze_rows(
        make_trip(month="2025-07", fare_amount=12.0), ingestion_time=JULY
    )
    bronze.overwrite_partitions(
        corrected_df, MONTH_PARTITIONS, also_clear=[("2025", "08")]
    )
    assert sync_months(bronze, silver) == [("2025", "07"), ("2025", "08")]
    assert sync_months(bronze, silver) == []
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        to_silver(bronze.read())
    )
    assert list_data_files(silver, "year=2025/month=06") == june_files


def test_sync_detects_correction_with_same_ingestion_time_and_appends_new_rows(
    bronze, silver, bronze_rows
):
    bronze.replace(
        bronze_rows(make_trip(), make_trip(month="2025-07")), MONTH_PARTITIONS
    )
    sync_months(bronze, silver)
    july_files = list_data_files(silver, "year=2025/month=07")
    bronze.overwrite_partitions(
        bronze_rows(make_trip(fare_amount=99.0)), MONTH_PARTITIONS
    )
    bronze.append(
        bronze_rows(make_trip(month="2025-07", fare_amount=5.0)), MONTH_PARTITIONS
    )
    sync_months(bronze, silver)
    assert collect_sorted_rows(silver.read(), "month", "fare_amount") == [
        ("06", 99.0),
        ("07", 5.0),
        ("07", 10.0),
    ]
    assert july_files < list_data_files(silver, "year=2025/month=07")

    silver.append(silver.read(), MONTH_PARTITIONS)
    sync_months(bronze, silver)
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        to_silver(bronze.read())
    )


def test_clean_trips_is_idempotent_and_reports_first_reject_reason(
    spark, silver, rejects, bronze_rows
):
    invalid_trips = [
        make_trip(seconds=-1, vendorid=None),
        make_trip(seconds=-1, dolocationid=9),
        make_trip(dolocationid=9),
    ]
    trips_df = bronze_rows(make_trip(seconds=0, fare_amount=-5.0), *invalid_trips)
    zones_df = frame(spark, "zone_lookup", [make_zone(1), make_zone(2)])
    for _ in range(2):
        clean_trips(trips_df, zones_df, silver, rejects)
    assert collect_sorted_rows(silver.read(), "fare_amount") == [(-5.0,)]
    assert collect_sorted_rows(rejects.read(), "reject_reason") == [
        ("bad_times",),
        ("missing_required",),
        ("unknown_zone",),
    ]


def test_retrying_interrupted_insert_creates_no_duplicates(spark, silver, bronze_rows):
    silver.replace(to_silver(bronze_rows(make_trip(extra=None))), MONTH_PARTITIONS)
    new_trips = [make_trip(mta_tax=None), make_trip(month="2025-07")]
    incoming_df = frame(
        spark, "published_trips", [make_trip(extra=None), *new_trips, *new_trips]
    )
    with stopped_before_move(lambda target: "silver/write=" in target):
        insert_new_trips(incoming_df, silver, parse_utc(JUNE))
    assert collect_sorted_rows(
        insert_new_trips(incoming_df, silver, parse_utc(JUNE))
    ) == [("2025-06", 1, 3, 1, 2), ("2025-07", 0, 2, 1, 1)]
    assert collect_sorted_rows(insert_new_trips(incoming_df, silver)) == [
        ("2025-06", 2, 3, 0, 2),
        ("2025-07", 1, 2, 0, 1),
    ]
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        to_silver(bronze_rows(make_trip(extra=None), *new_trips))
    )


def test_upsert_replaces_matching_trips_across_partitions_after_restart(
    spark, silver, bronze_rows
):
    existing_trips = [
        make_trip(vendorid=None),
        make_trip(vendorid=None),
        make_trip(month="2025-07"),
        make_trip(month="2025-08", vendorid=8),
    ]
    silver.replace(bronze_rows(*existing_trips), MONTH_PARTITIONS)
    august_files = list_data_files(silver, "year=2025/month=08")
    corrections_df = frame(
        spark,
        "published_trips",
        [make_trip(month="2025-07", vendorid=None, fare_amount=12.0)],
    )
    with stopped_before_move(lambda target: "silver/write=" in target):
        upsert_corrections(corrections_df, silver)
    upsert_corrections(corrections_df, silver)
    expected = [("07", None, 12.0), ("07", 1, 10.0), ("08", 8, 10.0)]
    assert (
        collect_sorted_rows(silver.read(), "month", "vendorid", "fare_amount")
        == expected
    )
    assert list_data_files(silver, "year=2025/month=08") == august_files


DELIVERIES = [
    [
        make_zone(1, "north", delivered=JUNE),
        make_zone(2, delivered=JUNE),
        make_zone(3, delivered=JUNE),
    ],
    [
        make_zone(1, "South", delivered=JULY),
        make_zone(1, "East", delivered=JULY),
        make_zone(2, " NORTH ", delivered=JULY),
    ],
    [
        make_zone(1, "North", delivered=AUGUST),
        *[make_zone(4, delivered=AUGUST)] * 3,
        make_zone(None, delivered=AUGUST),
    ],
]


def test_incremental_merge_with_replays_matches_full_history_build(
    spark, history, rejects
):
    for delivery in [*DELIVERIES, DELIVERIES[2], DELIVERIES[1]]:
        merge_deliveries(frame(spark, "zone_updates", delivery), history, rejects)
    assert collect_sorted_rows(
        history.read(), "location_id", "start_date", "end_date", "borough"
    ) == [
        (1, parse_utc(JUNE), parse_utc(JULY), "North"),
        (1, parse_utc(JULY), parse_utc(AUGUST), "South"),
        (1, parse_utc(AUGUST), None, "North"),
        (2, parse_utc(JUNE), None, "North"),
        (3, parse_utc(JUNE), None, "North"),
        (4, parse_utc(AUGUST), None, "North"),
    ]
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        zone_history(frame(spark, "zone_updates", sum(DELIVERIES, [])))
    )
    assert collect_sorted_rows(
        rejects.read(), "location_id", "borough", "reject_reason", "row_count"
    ) == [
        (None, "North", "null_id", 1),
        (1, "East", "conflicting_row", 1),
        (4, "North", "repeated_row", 2),
    ]


def test_out_of_order_row_is_rejected_as_late_delivery(spark, history, rejects):
    for month, borough in ((JUNE, "A"), (AUGUST, "C"), (JULY, "B")):
        merge_deliveries(
            frame(spark, "zone_updates", [make_zone(1, borough, delivered=month)]),
            history,
            rejects,
        )
    assert collect_sorted_rows(history.read(), "borough") == [("A",), ("C",)]
    assert collect_sorted_rows(
        rejects.read(), "delivered_at", "borough", "reject_reason"
    ) == [(parse_utc(JULY), "B", "late_delivery")]


def test_dated_delivery_supersedes_undated_delivery_on_timestamp_tie(spark, history):
    undated = [make_zone(1, "A")]
    dated = [make_zone(1, "B", delivered=JUNE)]
    for delivery in (undated, dated, undated + dated):
        merge_deliveries(
            frame(spark, "zone_updates", delivery),
            history,
            undated_time=parse_utc(JUNE),
        )
    assert collect_sorted_rows(history.read(), "borough", "is_current") == [
        ("A", False),
        ("B", True),
    ]


def test_interrupted_merge_preserves_previous_history_and_can_be_retried(
    spark, history
):
    first_df, second_df = (
        frame(spark, "zone_updates", delivery) for delivery in DELIVERIES[:2]
    )
    merge_deliveries(first_df, history)
    with stopped_before_move(lambda target: "history/write=" in target):
        merge_deliveries(second_df, history)
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        zone_history(first_df)
    )
    merge_deliveries(second_df, history)
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        zone_history(first_df.union(second_df))
    )


def test_merge_rejects_null_and_duplicate_ids_from_initial_load(
    spark, history, rejects
):
    lookup_df = frame(
        spark,
        "zone_lookup",
        [
            make_zone(1, "West"),
            make_zone(1, "East"),
            make_zone(2),
            make_zone(2),
            make_zone(None),
        ],
    )
    history.replace(
        build_initial_versions(
            to_bronze_zone(lookup_df, parse_utc(JUNE)), parse_utc(JUNE)
        )
    )
    merge_deliveries(
        frame(spark, "zone_updates", [make_zone(1, "East", delivered=JULY)]),
        history,
        rejects,
    )
    expected_versions = [(1, False, "West"), (1, True, "East"), (2, True, "North")]
    assert (
        collect_sorted_rows(history.read(), "location_id", "is_current", "borough")
        == expected_versions
    )
    assert find_history_violations(history.read(), "location_id").isEmpty()
    assert collect_sorted_rows(rejects.read(), "reject_reason") == [
        ("conflicting_row",),
        ("null_id",),
        ("repeated_row",),
    ]
