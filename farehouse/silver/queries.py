"""Entry points that run the silver jobs on a directory of raw tables. Tables are written to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze.trips import replace_months, to_bronze
from farehouse.bronze.zones import to_bronze_zone
from farehouse.defaults import FIRST_DELIVERY_TIME, PREVIOUS_RUN_TIME, RUN_TIME
from farehouse.functions.paths import with_file_month_partitions
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.silver import corrections, trips, zones
from farehouse.sinks.warehouse import create_scratch_table, scratch_warehouse
from farehouse.sources.raw import RawTables


def silver_trips_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, append its hashed rows to an empty silver table, and return that table."""
    with scratch_warehouse(spark) as warehouse:
        bronze = warehouse.bronze_trips
        silver = warehouse.silver_trips
        bronze.replace(
            to_bronze(RawTables(spark, data_dir).trips, RUN_TIME), MONTH_PARTITIONS
        )
        trips.append_trips(bronze.name, silver)
        return silver.read()


def silver_trips_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from bronze, overwrite the published months in bronze, and sync only those months to silver."""
    raw = RawTables(spark, data_dir)
    bronze = create_scratch_table(spark)
    silver = create_scratch_table(spark)
    bronze.replace(to_bronze(raw.trips, PREVIOUS_RUN_TIME), MONTH_PARTITIONS)
    trips.sync_months(bronze, silver)
    replace_months(raw.published_trips, bronze, RUN_TIME)
    trips.sync_months(bronze, silver)
    return silver.read()


def silver_trips_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trips into cleaned and quarantine tables, and return their union."""
    raw = RawTables(spark, data_dir)
    cleaned = create_scratch_table(spark)
    quarantine = create_scratch_table(spark)
    trips.clean_trips(
        with_file_month_partitions(raw.trips), raw.zone_deliveries, cleaned, quarantine
    )
    return cleaned.read().unionByName(quarantine.read(), allowMissingColumns=True)


def silver_trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trips, write each to the partition of its earliest file month, and return the table."""
    silver = create_scratch_table(spark)
    trips.deduplicate_trips(RawTables(spark, data_dir).trips, silver)
    return silver.read()


def silver_trips_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, insert the published trips that are not yet in their month, and return the counts."""
    raw = RawTables(spark, data_dir)
    silver = create_scratch_table(spark)
    silver.replace(
        trips.to_silver(to_bronze(raw.trips, PREVIOUS_RUN_TIME)), MONTH_PARTITIONS
    )
    return corrections.insert_new_trips(raw.published_trips, silver, RUN_TIME)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, upsert the published trips by trip key, and return each row with its outcome."""
    raw = RawTables(spark, data_dir)
    silver = create_scratch_table(spark)
    silver.replace(
        trips.to_silver(to_bronze(raw.trips, PREVIOUS_RUN_TIME)), MONTH_PARTITIONS
    )
    corrections.upsert_corrections(raw.published_trips, silver, RUN_TIME)
    return silver.read().drop("ingestion_date", "row_hash").fillna({"outcome": "kept"})


def reissued_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between a landed month and its currently published version."""
    raw = RawTables(spark, data_dir)
    return corrections.diff_reissued_months(raw.trips, raw.published_trips)


def reissued_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize added, removed and corrected trips per reissued month, with changed columns and fare impact."""
    return corrections.summarize_changes(reissued_month_diff(spark, data_dir))


def silver_zone_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first zone lookup into bronze, initialize the silver history from it, and return that table."""
    with scratch_warehouse(spark) as warehouse:
        bronze = warehouse.bronze_zone
        silver = warehouse.silver_zone
        bronze.replace(
            to_bronze_zone(RawTables(spark, data_dir).zone_lookup, FIRST_DELIVERY_TIME)
        )
        zones.load_initial_zones(bronze.name, silver, FIRST_DELIVERY_TIME)
        return silver.read()


def silver_zone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery, merge in the later ones, and return the SCD Type 2 history."""
    raw = RawTables(spark, data_dir)
    silver = create_scratch_table(spark)
    rejects = create_scratch_table(spark)
    zones.merge_deliveries(raw.zone_lookup, silver, rejects, FIRST_DELIVERY_TIME)
    zones.merge_deliveries(raw.zone_updates, silver, rejects)
    return silver.read()


def zone_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone attribute change between deliveries, with its old and new value."""
    return zones.find_attribute_changes(RawTables(spark, data_dir).zone_deliveries)
