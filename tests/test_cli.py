"""End-to-end tests that run the CLI commands in typical workflow order."""

import pyarrow.parquet as pq
import pytest

from farehouse.cli import main
from farehouse.sinks.warehouse import Warehouse
from tests.datasets import (
    parse_utc,
    write_landing_files,
    collect_sorted_rows,
    make_trip,
    write_broken_file,
)

ZONE_LOOKUP_CSV_TEMPLATE = '"LocationID","Borough","Zone","service_zone"\n1," {} ","Harbour","Core"\n2,"N/A","Quay","Ring"\n'


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that points bare path options such as ``--landing`` at that name under ``tmp_path``."""
    published_trips = [
        make_trip(),
        make_trip(),
        make_trip("2025-07-04", month="2025-07", pulocationid=3),
    ]
    write_landing_files(tmp_path / "publisher", published_trips, by="file_name")
    (tmp_path / "zone-csv").write_text(ZONE_LOOKUP_CSV_TEMPLATE.format("west"))

    def run_command(command: str, status: int = 0) -> None:
        path_options = (
            "--landing",
            "--warehouse",
            "--publisher",
            "--zone-csv",
            "--location",
            "--output",
            "--archive",
        )
        argv = [
            f"{arg}={tmp_path / arg[2:]}" if arg in path_options else arg
            for arg in command.split()
        ]
        assert main(argv) == status

    yield run_command
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name, *columns: collect_sorted_rows(
        Warehouse(spark, tmp_path / "warehouse").read(table_name), *columns
    )


def test_runs_pipeline_steps_from_publisher_to_gold(spark, tmp_path, run, stored):
    run("ingest-trips --publisher --landing --month-count 2")
    run(
        "bronze-trips --landing --warehouse --location --run-time 2026-01-05T06:00+01:00"
    )
    run("silver-trips --warehouse")
    assert (
        stored("silver.trips", "ingestion_date")
        == [(parse_utc("2026-01-05 05:00"),)] * 3
    )
    assert any(tmp_path.glob("location/*/year=2025/month=07"))

    run("bronze-zone --zone-csv --warehouse")
    run("silver-zone-first-load --warehouse --run-time 2025-06-01")
    (tmp_path / "zone-csv").write_text(ZONE_LOOKUP_CSV_TEMPLATE.format("east"))
    run("ingest-zones --zone-csv --landing --run-time 2025-09-01")
    run("silver-zone-merge --landing --warehouse")

    # A later command may run in a session whose catalog is empty.
    spark.sql("DROP DATABASE silver CASCADE")
    run("gold-fact --warehouse")
    assert stored("gold.fact_trips", "month", "borough") == [
        ("06", "East"),
        ("06", "East"),
        ("07", None),
    ]
    run("zones-as-of --warehouse --time 2025-08-31 --output")
    assert sorted(pq.read_table(tmp_path / "output")["borough"].to_pylist()) == [
        "N/a",
        "West",
    ]
    run("silver-clean --warehouse")
    assert stored("silver.trips_quarantine", "reject_reason") == [("unknown_zone",)]
    run("silver-dedup --landing --warehouse")
    assert stored("silver.trips_distinct", "copy_count", "file_count") == [
        (1, 1),
        (2, 1),
    ]


def test_summaries_refresh_changed_month_without_reading_other_months(
    tmp_path, run, stored
):
    write_landing_files(
        tmp_path / "landing", [make_trip(), make_trip("2025-05-31", month="2025-07")]
    )
    for summary in ("revenue", "distinct"):
        run(f"summarize-{summary} --landing --warehouse")

    write_broken_file(tmp_path / "landing" / make_trip()["file_path"])
    write_landing_files(tmp_path / "landing", [make_trip(month="2025-07")] * 2)
    for summary in ("revenue", "revenue", "distinct"):
        run(f"summarize-{summary} --landing --warehouse --months 2025-07,2025-08")
    assert stored("gold.revenue_by_month", "year_month", "total_fare_amount") == [
        ("2025-06", 30.0)
    ]
    assert stored("gold.month_sketches", "file_month", "row_count") == [
        ("2025-06", 1),
        ("2025-07", 2),
    ]


def test_published_corrections_propagate_to_bronze_and_silver(tmp_path, run, stored):
    write_landing_files(
        tmp_path / "landing",
        [make_trip(fare_amount=1.0), make_trip(month="2024-12", vendorid=2)],
    )
    run("bronze-new-files --landing --warehouse")
    run("silver-sync --warehouse")
    run("silver-upsert --publisher --warehouse")
    run("bronze-replace-months --publisher --warehouse")
    expected = [("06", 10.0), ("06", 10.0), ("07", 10.0), ("12", 10.0)]
    assert (
        stored("bronze.trips", "month", "fare_amount")
        == stored("silver.trips", "month", "fare_amount")
        == expected
    )


def test_update_builds_tables_and_purge_removes_old_months(
    spark, tmp_path, run, stored
):
    run("ingest-trips --publisher --landing --month-count 2")
    run("update --landing --warehouse", status=1)
    run("ingest-zones --zone-csv --landing")
    run("update --landing --warehouse")
    assert stored("bronze.zone", "locationid") == [(1,), (2,)]
    assert stored("gold.trips_with_zone", "borough") == [(None,), ("West",), ("West",)]
    assert stored("gold.fact_trips_star", "month") == [("06",)] * 2

    run("purge --warehouse --archive --cutoff 2025-07-01")
    assert (
        stored("gold.trips_with_zone", "month"),
        stored("gold.fact_trips_star"),
    ) == ([("07",)], [])
    run("unused-files --warehouse --table bronze.trips --output")
    assert [
        "month=06" in path
        for path in pq.read_table(tmp_path / "output")["path"].to_pylist()
    ] == [True]


def test_reports_read_directly_from_source_files(run, capsys):
    run("analyze --report revenue_by_borough --publisher --zone-csv")
    assert "| west  |20.0             |20.00" in capsys.readouterr().out


def test_failed_month_or_missing_table_exits_with_status_one(tmp_path, run):
    write_broken_file(tmp_path / "publisher/yellow_tripdata_2025-06.parquet")
    run("ingest-trips --publisher --landing --month-count 1", status=1)
    run("silver-trips --warehouse", status=1)


def test_queries_are_listed_and_run_by_name(run, small_data, capsys):
    run("queries")
    assert "landed_months" in capsys.readouterr().out
    run(f"query --name landed_months --data {small_data}")
    assert "|2025-06" in capsys.readouterr().out
    run(f"query --name nothing --data {small_data}", status=1)
