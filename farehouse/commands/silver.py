"""Commands that build and correct the silver tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.silver.corrections import insert_new_trips, upsert_corrections
from farehouse.silver.trips import (
    append_trips,
    clean_trips,
    deduplicate_trips,
    sync_months,
)
from farehouse.silver.zones import load_initial_zones, merge_deliveries
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.trip_files import read_landed_trips, read_published_trips
from farehouse.sources.zone_files import read_landed_deliveries


def silver_trips(
    spark: SparkSession,
    *,
    warehouse: str,
    source: str = "bronze.trips",
    table: str = "silver.trips",
    location: str | None = None,
    load_id: str | None = None,
    null_safe_hash: bool = False,
) -> None:
    """Add a content hash to each bronze trip and append it to silver."""
    tables = Warehouse(spark, warehouse)
    append_trips(
        tables.name_of(source), tables.table(table, location), load_id, null_safe_hash
    )


def silver_sync(spark: SparkSession, *, warehouse: str) -> None:
    """Sync changes from bronze to silver. Unlike an append, this is idempotent."""
    tables = Warehouse(spark, warehouse)
    sync_months(tables.bronze_trips, tables.silver_trips)


def silver_clean(
    spark: SparkSession, *, warehouse: str, source: str = "bronze.trips"
) -> None:
    """Split the trips into silver.trips_cleaned and silver.trips_quarantine, which says why."""
    tables = Warehouse(spark, warehouse)
    zones = tables.read("silver.zone").withColumnRenamed("location_id", "locationid")
    clean_trips(tables.read(source), zones, tables.cleaned_trips, tables.quarantine)


def silver_dedup(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    table: str = "silver.trips_distinct",
) -> None:
    """Deduplicate landed trips, writing each under the earliest file month in which it appears."""
    deduplicate_trips(
        read_landed_trips(spark, landing), Warehouse(spark, warehouse).table(table)
    )


def silver_insert_new(
    spark: SparkSession,
    *,
    publisher: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert published trips missing from their silver month partition, and show the counts."""
    return insert_new_trips(
        read_published_trips(spark, publisher),
        Warehouse(spark, warehouse).silver_trips,
        run_time,
    )


def silver_upsert(
    spark: SparkSession,
    *,
    publisher: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> None:
    """Upsert published trips into silver, matching on vendor, timestamps and route."""
    upsert_corrections(
        read_published_trips(spark, publisher),
        Warehouse(spark, warehouse).silver_trips,
        run_time,
    )


def silver_zone_first_load(
    spark: SparkSession,
    *,
    warehouse: str,
    source: str = "bronze.zone",
    table: str = "silver.zone",
    location: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Reinitialize the zone history: clean and hash each bronze row, and mark it current as of the run time."""
    tables = Warehouse(spark, warehouse)
    load_initial_zones(tables.name_of(source), tables.table(table, location), run_time)


def silver_zone_merge(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    table: str = "silver.zone",
    location: str | None = None,
) -> None:
    """Merge landed deliveries into the SCD Type 2 zone history. Invalid rows go to <table>_rejects."""
    tables = Warehouse(spark, warehouse)
    history = tables.table(table, location)
    rejects = tables.table(f"{table}_rejects")
    merge_deliveries(
        read_landed_deliveries(spark, landing), history, rejects, FIRST_DELIVERY_TIME
    )
