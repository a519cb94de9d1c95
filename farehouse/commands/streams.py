"""Streaming commands that update tables as files land. Without a trigger interval, they stop once caught up."""

from typing import Literal

from pyspark.sql import SparkSession

from farehouse.functions.paths import with_file_month_partitions
from farehouse.gold.dimensions import get_current_zones
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.trip_files import stream_landed_trips
from farehouse.streaming.batches import NUM_STATE_STORES, create_stateful_session
from farehouse.streaming.busy_periods import stream_periods
from farehouse.streaming.layers import (
    stream_into_bronze,
    stream_into_silver,
    stream_zone_deliveries,
)
from farehouse.streaming.revenue import (
    stream_closing_days,
    stream_revenue_by_month,
    stream_sliding_windows,
)
from farehouse.streaming.reversals import stream_cancellations


def stream_bronze(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append each trip file to bronze.trips as it lands, exactly once."""
    tables = Warehouse(spark, warehouse)
    checkpoint_dir = tables.progress_folder("bronze")
    stream_into_bronze(
        landing, tables.bronze_trips, checkpoint_dir, interval, files_per_batch
    ).awaitTermination()


def stream_silver(
    spark: SparkSession, *, warehouse: str, interval: str | None = None
) -> None:
    """Follow bronze.trips into silver.trips_unique without repeats; incomplete rows go to silver.trips_incomplete."""
    tables = Warehouse(spark, warehouse)
    unique = tables.table("silver.trips_unique")
    incomplete = tables.table("silver.trips_incomplete")
    checkpoint_dir = tables.progress_folder("silver")
    stream_into_silver(
        tables.bronze_trips.read_stream(), unique, incomplete, checkpoint_dir, interval
    ).awaitTermination()


def stream_zones(
    spark: SparkSession, *, landing: str, warehouse: str, interval: str | None = None
) -> None:
    """Merge each lookup delivery into the zone history as it lands."""
    tables = Warehouse(spark, warehouse)
    checkpoint_dir = tables.progress_folder("zones")
    rejects = tables.zone_rejects
    stream_zone_deliveries(
        landing, tables.silver_zone, checkpoint_dir, rejects, interval
    ).awaitTermination()


def stream_report(
    spark: SparkSession,
    *,
    report: Literal[
        "monthly_revenue",
        "borough_windows",
        "daily_close",
        "pickup_periods",
        "cancelled_trips",
    ],
    landing: str,
    warehouse: str,
    interval: str | None = None,
    state_stores: int = NUM_STATE_STORES,
) -> None:
    """Keep the table gold.<report> up to date as trip files land."""
    if report in ("monthly_revenue", "borough_windows"):
        spark = create_stateful_session(spark, state_stores)
    tables = Warehouse(spark, warehouse)
    table_name = f"gold.{report}"
    trips = with_file_month_partitions(stream_landed_trips(spark, landing))
    stream_options = {"progress": tables.progress_folder(report), "interval": interval}
    if report == "monthly_revenue":
        query = stream_revenue_by_month(
            trips, tables.table(table_name), **stream_options
        )
    elif report == "borough_windows":
        zones = get_current_zones(tables.read("silver.zone")).withColumnRenamed(
            "location_id", "locationid"
        )
        query = stream_sliding_windows(
            trips, zones, tables.table(table_name), **stream_options
        )
    elif report == "daily_close":
        query = stream_closing_days(
            trips,
            tables.table(table_name),
            tables.table("silver.trips_late"),
            **stream_options,
        )
    elif report == "pickup_periods":
        query = stream_periods(trips, tables.table(table_name), **stream_options)
    else:
        query = stream_cancellations(
            trips,
            tables.table("silver.billed_amounts"),
            tables.table(table_name),
            **stream_options,
        )
    query.awaitTermination()
