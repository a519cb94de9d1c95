"""Commands for building the gold layer, running the full pipeline and maintaining tables."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from farehouse.gold.facts import build_fact_trips
from farehouse.gold.star import build_star
from farehouse.plans.compaction import MAX_ROWS_PER_FILE, compact_trips
from farehouse.plans.publication import publish_tables
from farehouse.plans.refresh import refresh_warehouse
from farehouse.plans.retention import purge_trips
from farehouse.plans.update import (
    has_dimensional_model,
    publish_zone_file,
    update_dimensional_model,
    update_warehouse,
)
from farehouse.session import create_small_df
from farehouse.sinks.table import Table
from farehouse.sinks.warehouse import Warehouse


def gold_fact(
    spark: SparkSession,
    *,
    warehouse: str,
    source: str = "silver.trips",
    zones: str = "silver.zone",
    table: str = "gold.fact_trips",
    location: str | None = None,
    zone_column: Literal["pulocationid", "dolocationid"] = "pulocationid",
) -> None:
    """Create or replace the trip fact table, enriching each trip with its current zone attributes."""
    tables = Warehouse(spark, warehouse)
    build_fact_trips(
        tables.name_of(source),
        tables.name_of(zones),
        tables.table(table, location),
        zone_column,
    )


def gold_star(
    spark: SparkSession,
    *,
    warehouse: str,
    source: str = "silver.trips",
    zones: str = "silver.zone",
) -> None:
    """Create or replace the four dimensions and gold.fact_trips_star, numbering all keys anew."""
    tables = Warehouse(spark, warehouse)
    build_star(tables.read(source), tables.read(zones), tables)


def refresh(
    spark: SparkSession, *, landing: str, warehouse: str, run_time: datetime
) -> None:
    """Rebuild bronze, silver and the gold fact from the landing store. Reuse a run time to resume that run."""
    refresh_warehouse(landing, Warehouse(spark, warehouse), run_time)


def update(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally load new files and deliveries through to the star schema, and report each file's status."""
    return update_warehouse(landing, Warehouse(spark, warehouse), run_time).files


def zones_to_gold(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply the landed zone lookup to the wide fact table, and report the latest delivery's changes per zone."""
    return publish_zone_file(landing, Warehouse(spark, warehouse), run_time)


def purge(
    spark: SparkSession, *, warehouse: str, archive: str, cutoff: datetime
) -> DataFrame:
    """Archive trips older than the cutoff, delete them from all layers and exclude them from future loads."""
    tables = Warehouse(spark, warehouse)
    downstream_tables = {"silver": tables.silver_trips, "gold": tables.fact_trips}
    existing_tables = {
        name: table for name, table in downstream_tables.items() if table.exists()
    }
    report = purge_trips(
        tables.bronze_trips, existing_tables, Table(spark, archive), cutoff
    )
    if has_dimensional_model(tables):
        update_dimensional_model(tables)
    return report


def unused_files(
    spark: SparkSession, *, warehouse: str, table: str, location: str | None = None
) -> DataFrame:
    """List a table's superseded and orphaned files, for cleanup once in-flight reads and writes have finished."""
    paths = Warehouse(spark, warehouse).table(table, location).unused_paths()
    return create_small_df(spark, [(path,) for path in paths], "path string")


def publish(spark: SparkSession, *, warehouse: str) -> DataFrame:
    """Register the bronze and silver tables as external tables, and report what is visible to SQL clients."""
    return publish_tables(Warehouse(spark, warehouse))


def compact(
    spark: SparkSession,
    *,
    warehouse: str,
    table: str = "bronze.trips",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact the fragmented month partitions of a trips table, and report the counts."""
    return compact_trips(Warehouse(spark, warehouse).table(table), max_rows_per_file)
