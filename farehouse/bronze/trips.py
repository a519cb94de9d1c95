"""Adds ingestion metadata to trips, and overwrites and reads month partitions of the bronze trips table.

Each landed file contains one month, so these writes need no shuffle: each task writes the rows it reads.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from farehouse.bronze.retention import filter_retained_rows
from farehouse.functions.paths import (
    with_file_month_partitions,
    with_published_month_partitions,
)
from farehouse.functions.times import load_timestamp
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.sinks.table import Table


def to_bronze(landed_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add month partition columns, derived from the file path rather than pickup time, and an ingestion timestamp."""
    return with_file_month_partitions(landed_df).withColumn(
        "ingestion_date", load_timestamp(run_time)
    )


def replace_months(
    published_df: DataFrame, bronze: Table, run_time: datetime | None = None
) -> None:
    """Overwrite only the month partitions for which the publisher has a file.

    The landed files for those months remain marked as loaded.
    """
    trips_df = filter_retained_rows(
        with_published_month_partitions(published_df), bronze
    ).withColumn("ingestion_date", load_timestamp(run_time))
    bronze.overwrite_partitions(
        trips_df, MONTH_PARTITIONS, properties=bronze.properties()
    )


def read_months(table: Table, first_month: str, last_month: str) -> DataFrame:
    """Read an inclusive range of file months without opening files in other partitions."""
    return table.read_partitions(
        month
        for month in table.partitions()
        if first_month <= "-".join(month) <= last_month
    )
