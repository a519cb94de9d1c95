"""Incrementally propagates newly landed data to gold, processing only what has changed."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farehouse.bronze.loading import append_new_files
from farehouse.bronze.zones import load_zone_deliveries
from farehouse.gold.facts import define_fact_view, update_fact_trips
from farehouse.gold.upkeep import update_star
from farehouse.operators.multisets import count_row_occurrences
from farehouse.schemas import ZONE_TEXT_COLUMNS
from farehouse.session import run_concurrently
from farehouse.silver.cleaning import update_cleaned_trips
from farehouse.silver.trips import sync_months
from farehouse.silver.zones import sync_history
from farehouse.sinks.following import SOURCE_VERSION
from farehouse.sinks.layout import Partition
from farehouse.sinks.warehouse import Warehouse


class UpdateResult(NamedTuple):
    """The load status of each new or replaced trip file, and the changed months in the keyed and wide fact tables."""

    files: DataFrame
    keyed_months: list[Partition]
    wide_months: list[Partition]


def update_warehouse(
    landing: str, warehouse: Warehouse, run_time: datetime | None = None
) -> UpdateResult:
    """Load new trip files and zone deliveries, and update the cleaned trips, dimensions and keyed fact table.

    The result matches a full refresh except for load timestamps. Each step determines its pending work from
    table properties, so a run with no new data opens no trip files and an interrupted run is safe to
    restart. Gold is skipped until a zone lookup has landed.

    The wide fact is exposed as a view. If a materialized wide fact table exists, it is updated too, which
    rewrites every month containing a trip in a changed zone.
    """
    file_report = update_silver(landing, warehouse, run_time)
    keyed_months = update_dimensional_model(warehouse)
    return UpdateResult(
        file_report,
        keyed_months,
        update_fact_trips(warehouse) if warehouse.fact_trips.exists() else [],
    )


def update_silver(
    landing: str, warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Sync bronze and silver with the landing store, and return the trip file load report."""

    def update_trips() -> DataFrame:
        report = append_new_files(landing, warehouse.bronze_trips, run_time)
        sync_months(warehouse.bronze_trips, warehouse.silver_trips)
        return report

    def update_zones() -> None:
        load_zone_deliveries(
            landing, warehouse.bronze_zone, run_time, only_if_changed=True
        )
        sync_history(
            warehouse.bronze_zone, warehouse.silver_zone, warehouse.zone_rejects
        )

    return run_concurrently(warehouse.spark, [update_trips, update_zones])[0]


def update_dimensional_model(warehouse: Warehouse) -> list[Partition]:
    """Sync the cleaned trips and the star schema with silver, and return the fact table's changed months."""
    update_cleaned_trips(
        warehouse.silver_trips,
        warehouse.silver_zone,
        warehouse.cleaned_trips,
        warehouse.quarantine,
    )
    changed_months = update_star(warehouse)
    define_fact_view(warehouse)
    return changed_months


def has_dimensional_model(warehouse: Warehouse) -> bool:
    """Return whether an incremental run has initialized a star schema in this warehouse."""
    return SOURCE_VERSION in warehouse.cleaned_trips.properties()


def publish_zone_file(
    landing: str, warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Propagate the landed zone lookup to the wide fact table, and report the latest delivery's outcome per zone."""
    update_silver(landing, warehouse, run_time)
    update_fact_trips(warehouse)

    deliveries = warehouse.bronze_zone.read()
    history = warehouse.silver_zone.read()
    last_delivered_at = deliveries.agg(F.max("delivered_at")).scalar()
    counts = count_row_occurrences(
        delivered=deliveries.filter(
            col("delivered_at").eqNullSafe(last_delivered_at)
        ).selectExpr("locationid AS location_id"),
        versions=history.select("location_id"),
        trip_count=warehouse.fact_trips.read().select("location_id"),
    )
    outcome = (
        when(col("delivered") == 0, "absent")
        .when(col("start_date") != last_delivered_at, "unchanged")
        .when(col("versions") == 1, "new")
        .otherwise("changed")
    )
    current_zones = history.filter("is_current").join(counts, "location_id")
    return current_zones.select(
        "location_id", *ZONE_TEXT_COLUMNS, outcome.alias("outcome"), "trip_count"
    )
