"""Commands that load landed files into bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze.backfill import backfill_months
from farehouse.bronze.drift import load_drifted_trips
from farehouse.bronze.loading import append_new_files, load_trips
from farehouse.bronze.trips import replace_months
from farehouse.bronze.zones import load_zones
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.trip_files import read_published_trips


def bronze_trips(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    table: str = "bronze.trips",
    location: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the bronze trips table from all landed files, and show each file's load status."""
    return load_trips(
        landing, Warehouse(spark, warehouse).table(table, location), run_time
    )


def bronze_zone(
    spark: SparkSession,
    *,
    zone_csv: str,
    warehouse: str,
    table: str = "bronze.zone",
    location: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the bronze zone table from a lookup file."""
    load_zones(zone_csv, Warehouse(spark, warehouse).table(table, location), run_time)


def bronze_new_files(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load new or modified landed files exactly once, and show each file's load status."""
    return append_new_files(landing, Warehouse(spark, warehouse).bronze_trips, run_time)


def bronze_backfill(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill bronze and show each month's load status. An unreadable file fails only its own month."""
    tables = Warehouse(spark, warehouse)
    return backfill_months(
        landing, tables.bronze_trips, tables.table("bronze.backfill_ledger"), run_time
    )


def bronze_drifted(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild bronze from files with schema drift, and show the drift for each month."""
    return load_drifted_trips(
        landing, Warehouse(spark, warehouse).bronze_trips, run_time
    )


def bronze_replace_months(
    spark: SparkSession,
    *,
    publisher: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> None:
    """Overwrite only the bronze month partitions for which the publisher has a file."""
    replace_months(
        read_published_trips(spark, publisher),
        Warehouse(spark, warehouse).bronze_trips,
        run_time,
    )
