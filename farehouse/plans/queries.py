"""Entry points that run warehouse-wide jobs on a directory of raw tables, using a warehouse in shared scratch space."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.bronze.trips import to_bronze
from farehouse.bronze.zones import to_bronze_zone
from farehouse.defaults import (
    FIRST_DELIVERY_TIME,
    KEEP_TRIPS_FROM,
    PREVIOUS_RUN_TIME,
    RUN_MONTH,
    RUN_TIME,
)
from farehouse.gold.facts import trips_with_zone
from farehouse.landing.store import LandingStore
from farehouse.plans.publication import publish_tables
from farehouse.plans.refresh import refresh_warehouse, summarize_fact
from farehouse.plans.retention import purge_trips
from farehouse.plans.update import publish_zone_file, update_warehouse
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import checkpoint, run_concurrently
from farehouse.silver.trips import to_silver
from farehouse.silver.zones import build_initial_versions, zone_history
from farehouse.sinks.warehouse import create_scratch_table, scratch_warehouse
from farehouse.sources.raw import RawTables


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw files, run a full refresh, and summarize the gold fact table by month and borough."""
    raw = RawTables(spark, data_dir)
    landing = LandingStore.scratch(spark)
    run_concurrently(
        spark,
        [
            partial(landing.land_deliveries, raw.zone_deliveries),
            partial(landing.land_trips, raw.trips),
        ],
    )
    with scratch_warehouse(spark) as warehouse:
        refresh_warehouse(landing.root, warehouse, RUN_TIME)
        return summarize_fact(warehouse.fact_trips.read())


def zone_file_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone history, propagate the landed zone CSV to the gold fact table, and report each zone's outcome."""
    raw = RawTables(spark, data_dir)
    landing = LandingStore.scratch(spark)
    run_concurrently(
        spark,
        [
            partial(landing.land_deliveries, raw.zone_deliveries),
            partial(landing.land_trips, raw.trips),
        ],
    )
    last_delivered_at = (
        raw.zone_updates.agg(F.max("delivered_at")).toArrow()[0][0].as_py()
    )
    with scratch_warehouse(spark) as warehouse:
        warehouse.silver_zone.replace(zone_history(raw.zone_deliveries))
        landing.land_zone_csv(
            raw.zone_csv_lines,
            max(last_delivered_at or RUN_TIME, RUN_TIME) + timedelta(seconds=1),
        )
        return publish_zone_file(landing.root, warehouse, RUN_TIME)


def trip_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and gold, archive and purge trips before the retention cutoff, and report by month."""
    raw = RawTables(spark, data_dir)
    trips = to_bronze(raw.trips, RUN_TIME)
    history = zone_history(raw.zone_deliveries)
    layer_dfs = {
        "bronze": trips,
        "silver": to_silver(trips),
        "gold": trips_with_zone(trips, history),
    }
    tables = {name: create_scratch_table(spark) for name in layer_dfs}
    run_concurrently(
        spark,
        [
            partial(tables[name].replace, layer_dfs[name], MONTH_PARTITIONS)
            for name in layer_dfs
        ],
    )
    return purge_trips(
        tables.pop("bronze"), tables, create_scratch_table(spark), KEEP_TRIPS_FROM
    )


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze and silver tables, register them as external tables, and report their counts."""
    raw = RawTables(spark, data_dir)
    trips = to_bronze(raw.trips, RUN_TIME)
    zones = to_bronze_zone(raw.zone_lookup, FIRST_DELIVERY_TIME)
    with scratch_warehouse(spark) as warehouse:
        run_concurrently(
            spark,
            [
                partial(warehouse.bronze_zone.unnamed().replace, zones),
                partial(
                    warehouse.silver_zone.unnamed().replace,
                    build_initial_versions(zones, FIRST_DELIVERY_TIME),
                ),
                partial(
                    warehouse.bronze_trips.unnamed().replace, trips, MONTH_PARTITIONS
                ),
                partial(
                    warehouse.silver_trips.unnamed().replace,
                    to_silver(trips),
                    MONTH_PARTITIONS,
                ),
            ],
        )
        # The report reads the tables by name, so materialize it while they are still in the catalog.
        return checkpoint(publish_tables(warehouse))
