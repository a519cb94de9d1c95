"""Tests for the warehouse-wide jobs: refresh, update, purge, publication and compaction."""

import pyarrow.parquet as pq
import pytest

from farehouse.bronze.loading import load_trips
from farehouse.functions.paths import LANDED_ZONE_FILE, with_file_month_partitions
from farehouse.gold.facts import FACT_VIEW
from farehouse.gold.star import FACT
from farehouse.landing.store import LandingStore
from farehouse.plans import compaction
from farehouse.plans.compaction import compact, compact_trips
from farehouse.plans.publication import publish_tables
from farehouse.plans.refresh import refresh_warehouse, summarize_fact
from farehouse.plans.retention import purge_trips
from farehouse.plans.update import publish_zone_file, update_warehouse
from farehouse.quality.gates import QualityError
from farehouse.schemas import MONTH_PARTITIONS, PICKUP_TIME
from farehouse.sinks.table import Table
from farehouse.sinks.warehouse import Warehouse
from tests.datasets import (
    parse_utc,
    list_data_files,
    frame,
    write_landing_files,
    collect_sorted_rows,
    corrupt_file_preserving_stat,
    make_trip,
    make_zone,
)
from tests.running import recorded_writes, stopped_before_move

RUN_TIME = parse_utc("2026-01-05")
JUNE = "2025-06-01"
EXPECTED_SUMMARY = [("2025", "06", "West", 2, 20.0), ("2025", "07", None, 1, 10.0)]


@pytest.fixture
def landing(spark, tmp_path):
    store = LandingStore(
        spark,
        write_landing_files(
            tmp_path / "landing",
            [make_trip(), make_trip(), make_trip(month="2025-07", pulocationid=3)],
        ),
    )
    store.land_deliveries(
        frame(
            spark,
            "zone_updates",
            [make_zone(1), make_zone(1, "west", delivered="2025-07-01")],
        )
    )
    return store


def test_interrupted_refresh_resumes_incomplete_stages(landing, warehouse):
    with stopped_before_move(
        lambda target: "_runs" in target and target.endswith("silver_trips")
    ):
        refresh_warehouse(landing.root, warehouse, RUN_TIME)
    assert not warehouse.fact_trips.exists()
    assert refresh_warehouse(landing.root, warehouse, RUN_TIME) == [
        "silver_trips",
        "gold_fact_trips",
    ]
    assert refresh_warehouse(landing.root, warehouse, RUN_TIME) == []
    assert (
        collect_sorted_rows(summarize_fact(warehouse.read("gold.fact_trips")))
        == EXPECTED_SUMMARY
    )

    files_before = list_data_files(warehouse.silver_trips)
    expected_counts = [
        ("bronze.trips", 3, 2),
        ("bronze.zone", 2, 1),
        ("silver.trips", 3, 2),
        ("silver.zone", 2, 1),
    ]
    assert (
        collect_sorted_rows(
            publish_tables(warehouse), "table_name", "row_count", "location_count"
        )
        == expected_counts
    )
    assert list_data_files(warehouse.silver_trips) == files_before


def test_gold_is_not_published_when_layer_row_counts_differ(landing, warehouse):
    with stopped_before_move(lambda target: "fact_trips" in target):
        refresh_warehouse(landing.root, warehouse, RUN_TIME)
    silver = warehouse.silver_trips
    silver.append(silver.read().limit(1), MONTH_PARTITIONS)
    with pytest.raises(QualityError, match="row counts differ"):
        refresh_warehouse(landing.root, warehouse, RUN_TIME)
    assert not warehouse.fact_trips.exists()


def test_update_rewrites_only_partitions_with_new_trips_or_changed_zones(
    spark, tmp_path, landing, warehouse
):
    refresh_warehouse(landing.root, warehouse, RUN_TIME)
    tables = (warehouse.bronze_trips, warehouse.silver_trips, warehouse.fact_trips)
    june_files = [list_data_files(table, "year=2025/month=06") for table in tables]

    write_landing_files(tmp_path / "landing", [make_trip(month="2025-08")])
    landing.land_deliveries(
        frame(spark, "zone_updates", [make_zone(3, "East", delivered="2025-09-01")])
    )
    with stopped_before_move(lambda target: "fact_trips/" in target):
        update_warehouse(landing.root, warehouse)
    assert update_warehouse(landing.root, warehouse).wide_months == [
        ("2025", "07"),
        ("2025", "08"),
    ]
    assert update_warehouse(landing.root, warehouse).wide_months == []

    expected = [
        EXPECTED_SUMMARY[0],
        ("2025", "07", "East", 1, 10.0),
        ("2025", "08", "West", 1, 10.0),
    ]
    assert (
        collect_sorted_rows(summarize_fact(warehouse.read("gold.fact_trips")))
        == expected
    )
    assert [
        list_data_files(table, "year=2025/month=06") for table in tables
    ] == june_files


def land_zone_updates(landing: LandingStore, *zones: dict) -> None:
    landing.land_deliveries(frame(landing.spark, "zone_updates", zones))


def collect_table_rows(warehouse: Warehouse, *table_names: str) -> list[list[tuple]]:
    return [
        collect_sorted_rows(warehouse.read(table_name).drop("ingestion_date"))
        for table_name in table_names
    ]


def test_update_matches_full_refresh_after_late_delivery_and_correction_with_same_ingestion_time(
    spark, tmp_path, landing, warehouse
):
    land_zone_updates(landing, make_zone(1, "South", delivered="2025-09-01"))
    refresh_warehouse(landing.root, warehouse, RUN_TIME)
    land_zone_updates(
        landing,
        *[
            make_zone(location_id, "East", delivered="2025-08-01")
            for location_id in (1, 3, None)
        ],
    )
    write_landing_files(
        tmp_path / "landing", [make_trip(), make_trip(fare_amount=99.0)]
    )
    update_warehouse(landing.root, warehouse, RUN_TIME)

    rebuilt = Warehouse(spark, tmp_path / "rebuilt", f"{warehouse.prefix}rebuilt_")
    refresh_warehouse(landing.root, rebuilt, RUN_TIME)
    table_names = (
        "bronze.trips",
        "bronze.zone",
        "silver.trips",
        "silver.zone",
        "gold.fact_trips",
    )
    assert collect_table_rows(warehouse, *table_names, FACT_VIEW) == collect_table_rows(
        rebuilt, *table_names, "gold.fact_trips"
    )
    assert collect_sorted_rows(warehouse.zone_rejects.read(), "reject_reason") == [
        ("null_id",)
    ]


@pytest.mark.parametrize(
    "fatal",
    ["trips_quarantine/", "trips_cleaned/", "dim_rate_code/", "fact_trips_star/"],
)
def test_new_zones_release_quarantined_trips_and_preserve_surrogate_keys_after_restart(
    tmp_path, landing, warehouse, fatal
):
    land_zone_updates(landing, make_zone(2, delivered=JUNE))
    update_warehouse(landing.root, warehouse)
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "pulocationid", "reject_reason"
    ) == [(3, "unknown_zone")]

    land_zone_updates(
        landing,
        make_zone(3, delivered="2025-09-01"),
        make_zone(0, delivered="2025-09-01"),
    )
    write_landing_files(
        tmp_path / "landing",
        [make_trip(month="2025-08", pulocationid=0, ratecodeid=0, payment_type=None)],
    )
    with stopped_before_move(lambda target: fatal in target):
        update_warehouse(landing.root, warehouse)
    update_warehouse(landing.root, warehouse)
    fact_keys = collect_sorted_rows(
        warehouse.read(FACT),
        "loaded_run",
        "month",
        "pickup_zone_sk",
        "rate_code_sk",
        "payment_type_sk",
    )
    assert fact_keys == [
        (1, "06", 1, 1, 1),
        (1, "06", 1, 1, 1),
        (2, "07", 4, 1, 1),
        (2, "08", 3, 2, -1),
    ]
    assert warehouse.quarantine.read().isEmpty()


def test_noop_update_reads_no_trip_files_and_zone_rename_reads_only_quarantine(
    tmp_path, landing, warehouse
):
    land_zone_updates(landing, make_zone(2, delivered=JUNE))
    update_warehouse(landing.root, warehouse)
    tables = (
        warehouse.bronze_trips,
        warehouse.silver_trips,
        warehouse.cleaned_trips,
        warehouse.table(FACT),
    )
    files_before = [list_data_files(table) for table in tables]
    for path in set(tmp_path.glob("landing/yellow_taxi/*/*.parquet")).union(
        *files_before
    ):
        corrupt_file_preserving_stat(path)

    land_zone_updates(landing, make_zone(1, "Renamed", delivered="2025-10-01"))
    assert update_warehouse(landing.root, warehouse).keyed_months == []
    assert collect_sorted_rows(
        warehouse.read("gold.dim_zone"), "zone_sk", "borough"
    ) == [(1, "Renamed"), (2, "North")]
    assert [list_data_files(table) for table in tables] == files_before

    for path in list_data_files(warehouse.quarantine):
        corrupt_file_preserving_stat(path)
    with recorded_writes() as write_plans:
        assert update_warehouse(landing.root, warehouse).files.isEmpty()
    assert write_plans == []


def test_gold_requires_zone_lookup_and_accepts_landed_csv_alone(tmp_path, warehouse):
    landing_root = write_landing_files(
        tmp_path / "landing", [make_trip(), make_trip(pulocationid=2)]
    )
    for job in (refresh_warehouse, update_warehouse, publish_zone_file):
        with pytest.raises(FileNotFoundError, match="no zone lookup"):
            job(landing_root, warehouse, RUN_TIME)
    assert not warehouse.fact_trips.exists()

    lookup_path = tmp_path / "landing" / LANDED_ZONE_FILE
    lookup_path.parent.mkdir()
    lookup_path.write_text(
        "id,borough,zone,service\n1,west,a,b\n2,east,a,b\n3,east,a,b\n"
    )
    refresh_warehouse(landing_root, warehouse, RUN_TIME)
    assert collect_sorted_rows(warehouse.read("gold.fact_trips"), "borough") == [
        ("East",),
        ("West",),
    ]

    lookup_path.write_text(
        "id,borough,zone,service\n1,south,a,b\n3,EAST,a,b\n4,north,a,b\n"
    )
    expected = [
        (1, "South", "changed", 1),
        (2, "East", "absent", 1),
        (3, "East", "unchanged", 0),
        (4, "North", "new", 0),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                publish_zone_file(landing_root, warehouse),
                "location_id",
                "borough",
                "outcome",
                "trip_count",
            )
            == expected
        )
        assert warehouse.silver_zone.read().count() == 5


@pytest.mark.parametrize("fatal", ["_retention/", "silver/trips/"])
def test_interrupted_purge_archives_once_and_purged_trips_are_not_reloaded(
    spark, tmp_path, landing, warehouse, fatal
):
    expired_trips = [
        *[make_trip("2025-05-31 23:59", month="2025-08")] * 2,
        make_trip(month="2024-12", **{PICKUP_TIME: None}),
    ]
    write_landing_files(
        tmp_path / "landing", [*expired_trips, make_trip(JUNE, month="2025-08")]
    )
    refresh_warehouse(landing.root, warehouse, RUN_TIME)
    bronze = warehouse.bronze_trips
    archive = Table(spark, tmp_path / "archive")
    downstream_tables = {"silver": warehouse.silver_trips, "gold": warehouse.fact_trips}
    june_files = list_data_files(bronze, "year=2025/month=06")

    with stopped_before_move(lambda target: fatal in target):
        purge_trips(bronze, downstream_tables, archive, parse_utc(JUNE))
    for _ in range(2):
        row_counts_df = (
            purge_trips(bronze, downstream_tables, archive, parse_utc(JUNE))
            .groupBy("layer")
            .sum("rows_after")
        )
        assert collect_sorted_rows(row_counts_df) == [
            ("archive", 3),
            ("bronze", 4),
            ("gold", 4),
            ("silver", 4),
        ]
    assert list_data_files(bronze, "year=2025/month=06") == june_files

    load_trips(landing.root, bronze)
    assert collect_sorted_rows(bronze.read(), "month") == [
        ("06",),
        ("06",),
        ("07",),
        ("08",),
    ]


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table with ten identical June trips in ten files and a single-file July partition."""
    table = warehouse.bronze_trips
    trips_df = frame(spark, "trips", [make_trip()] * 10 + [make_trip(month="2025-07")])
    table.replace(
        with_file_month_partitions(trips_df), MONTH_PARTITIONS, max_rows_per_file=1
    )
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    fragmented,
):
    rows_before = collect_sorted_rows(fragmented.read())
    july_files = list_data_files(fragmented, "year=2025/month=07")
    with stopped_before_move(lambda target: "trips/write=" in target):
        compact(fragmented, max_rows_per_file=4)
    assert collect_sorted_rows(fragmented.spark.table(fragmented.name)) == rows_before
    report_df = compact_trips(fragmented, max_rows_per_file=4)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(fragmented, "year=2025/month=06")
    ]
    assert 3 <= len(rows_per_file) <= 6 and max(rows_per_file) <= 4
    assert collect_sorted_rows(report_df, "month", "row_count", "files_after") == [
        ("06", 10, len(rows_per_file)),
        ("07", 1, 1),
    ]
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert list_data_files(fragmented, "year=2025/month=07") == july_files


def test_compaction_is_not_committed_when_rows_change(fragmented, monkeypatch):
    files_before = list_data_files(fragmented)
    original_repartition = compaction._one_task_per_file
    monkeypatch.setattr(
        compaction,
        "_one_task_per_file",
        lambda *args: original_repartition(*args).distinct(),
    )
    with pytest.raises(QualityError, match="rows have changed"):
        compact(fragmented)
    assert list_data_files(fragmented) == files_before


def test_compaction_supports_unpartitioned_tables(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(10, numPartitions=5))
    compact(table)
    assert len(list_data_files(table)) == 1 and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(spark.range(10))
