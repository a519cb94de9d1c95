"""Runs the bronze jobs on a directory of raw tables, writing their output to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze.loading import load_trips
from farehouse.bronze.trips import read_months, replace_months, to_bronze
from farehouse.bronze.zones import load_zones
from farehouse.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from farehouse.landing.store import LandingStore
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.sinks.warehouse import create_scratch_table, scratch_warehouse
from farehouse.sources.raw import RawTables


def bronze_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trip files, rebuild bronze from them, and return the resulting table."""
    landing = LandingStore.scratch(spark)
    landing.land_trips(RawTables(spark, data_dir).trips)
    with scratch_warehouse(spark) as warehouse:
        load_trips(landing.root, warehouse.bronze_trips, RUN_TIME)
        return warehouse.bronze_trips.read()


def bronze_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone CSV, load it into bronze, and return the resulting table."""
    path = LandingStore.scratch(spark).land_zone_csv(
        RawTables(spark, data_dir).zone_csv_lines
    )
    with scratch_warehouse(spark) as warehouse:
        load_zones(path, warehouse.bronze_zone, RUN_TIME)
        return warehouse.bronze_zone.read()


def read_months_by_path(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2025-11",
    last_month: str = "2026-02",
) -> DataFrame:
    """Write bronze, then read a range of month partitions by path, without a catalog."""
    bronze = create_scratch_table(spark)
    bronze.replace(
        to_bronze(RawTables(spark, data_dir).trips, RUN_TIME), MONTH_PARTITIONS
    )
    return read_months(bronze, first_month, last_month).drop("ingestion_date")


def replace_published_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, overwrite the months available from the publisher, and return the resulting table."""
    raw = RawTables(spark, data_dir)
    bronze = create_scratch_table(spark)
    bronze.replace(to_bronze(raw.trips, PREVIOUS_RUN_TIME), MONTH_PARTITIONS)
    replace_months(raw.published_trips, bronze, RUN_TIME)
    return bronze.read()
