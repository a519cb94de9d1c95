"""Gold layer jobs over a directory of raw tables. Output tables are written to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.bronze.trips import to_bronze
from farehouse.defaults import RUN_TIME
from farehouse.gold import as_of, star
from farehouse.gold.dimensions import CODE_COLUMNS, build_zone_version_dimension
from farehouse.gold.facts import build_fact_trips
from farehouse.gold.trip_keys import with_trip_keys
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import run_concurrently
from farehouse.silver.trips import to_silver
from farehouse.silver.zones import zone_history
from farehouse.sinks.warehouse import scratch_warehouse
from farehouse.sources.raw import RawTables


def gold_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, build the trip fact table from them, and read it back."""
    raw = RawTables(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        trips = warehouse.silver_trips
        zone = warehouse.silver_zone
        fact = warehouse.fact_trips
        run_concurrently(
            spark,
            [
                lambda: zone.replace(zone_history(raw.zone_deliveries)),
                lambda: trips.replace(
                    to_silver(to_bronze(raw.trips, RUN_TIME)), MONTH_PARTITIONS
                ),
            ],
        )
        build_fact_trips(trips.name, zone.name, fact)
        return fact.read()


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone history, build the zone dimension from its current rows, and read it back."""
    with scratch_warehouse(spark) as warehouse:
        history = warehouse.silver_zone
        history.replace(zone_history(RawTables(spark, data_dir).zone_deliveries))
        star.build_zone_dimension(history.read(), warehouse)
        return warehouse.table("gold.dim_zone").read()


def dim_zone_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all zone versions with surrogate keys that remain stable across later deliveries."""
    return build_zone_version_dimension(
        zone_history(RawTables(spark, data_dir).zone_deliveries)
    )


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datetime dimension and read it back."""
    with scratch_warehouse(spark) as warehouse:
        star.build_datetime_dimension(RawTables(spark, data_dir).trips, warehouse)
        return warehouse.table("gold.dim_datetime").read()


def dim_rate_and_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate code and payment type dimensions and return their union, tagged with ``dimension_name``."""
    with scratch_warehouse(spark) as warehouse:
        star.build_code_dimensions(RawTables(spark, data_dir).trips, warehouse)
        rate_codes, payment_types = (
            warehouse.table(f"gold.dim_{name}")
            .read()
            .select(lit(name).alias("dimension_name"), "*")
            for name in CODE_COLUMNS
        )
        return rate_codes.union(payment_types)


def fact_trips_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and read back its fact table."""
    raw = RawTables(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        star.build_star(raw.trips, zone_history(raw.zone_deliveries), warehouse)
        return warehouse.table("gold.fact_trips_star").read()


def trip_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a sequential, deterministic surrogate key in chronological order."""
    return with_trip_keys(RawTables(spark, data_dir).trips, straight_from_files=True)


def fact_trips_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its point-in-time pickup and dropoff boroughs."""
    raw = RawTables(spark, data_dir)
    return as_of.trips_with_boroughs_as_of(raw.trips, raw.zone_deliveries)


def borough_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical revenue reassigned between boroughs when reports use the latest zones."""
    raw = RawTables(spark, data_dir)
    return as_of.restated_revenue(raw.trips, raw.zone_deliveries)
