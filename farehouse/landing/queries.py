"""Landing jobs that run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.defaults import RUN_MONTH
from farehouse.landing import inspection, planning
from farehouse.landing.store import LandingStore
from farehouse.schemas import ZONE_SCHEMA
from farehouse.sources.inferred_csv import read_first_records, read_csv_as_strings
from farehouse.sources.raw import RAW_SCHEMAS, RawTables


def landed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have a trip file in the landing store, in ascending order."""
    return planning.landed_months(RawTables(spark, data_dir).landing_objects)


def missing_months_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing target month, its paths, and whether the next run includes it."""
    return planning.find_missing_months(
        RawTables(spark, data_dir).landing_objects, run_month=RUN_MONTH
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trip files that are empty, unlisted or have a non-standard name."""
    raw = RawTables(spark, data_dir)
    return inspection.audit_listing(raw.landing_objects, raw.trips)


def trip_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest trips in each landed file."""
    return inspection.preview_files(RawTables(spark, data_dir).trips)


def zone_csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone CSV, read it without a schema, and report its shape and inferred types."""
    path = LandingStore.scratch(spark).land_zone_csv(
        RawTables(spark, data_dir).zone_csv_lines
    )
    return inspection.describe_csv(*read_csv_as_strings(spark, path))


def zone_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone CSV and return its first five records."""
    path = LandingStore.scratch(spark).land_zone_csv(
        RawTables(spark, data_dir).zone_csv_lines
    )
    return read_first_records(spark, path, ZONE_SCHEMA.names)


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw table as delivered."""
    raw = RawTables(spark, data_dir)
    return inspection.get_table_shapes(
        **{name: raw.as_delivered(name) for name in RAW_SCHEMAS}
    )
