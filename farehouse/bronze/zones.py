"""Loads the zone lookup into bronze."""

from datetime import datetime

from pyspark.sql import DataFrame

from farehouse.functions.times import load_timestamp
from farehouse.sinks.table import Table
from farehouse.sources.zone_files import (
    fingerprint_landed_deliveries,
    read_landed_deliveries,
    read_zone_csv,
)


def to_bronze_zone(zones: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add an ingestion timestamp to the raw zone lookup rows."""
    return zones.withColumn("ingestion_date", load_timestamp(run_time))


def load_zones(csv_path: str, bronze: Table, run_time: datetime | None = None) -> None:
    """Overwrite the bronze zone table from a lookup CSV file."""
    bronze.replace(to_bronze_zone(read_zone_csv(bronze.spark, csv_path), run_time))


def load_zone_deliveries(
    landing: str,
    bronze: Table,
    run_time: datetime | None = None,
    only_if_changed: bool = False,
) -> None:
    """Overwrite the bronze zone table with all landed lookup deliveries. Raises if there are none."""
    properties = {"deliveries": fingerprint_landed_deliveries(bronze.spark, landing)}
    if not (only_if_changed and bronze.properties() == properties):
        bronze.replace(
            to_bronze_zone(read_landed_deliveries(bronze.spark, landing), run_time),
            properties=properties,
        )
