"""Naming conventions for landed and published files, and helpers to extract months from their paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    last_day,
    lit,
    nullif,
    regexp_extract,
    substring,
)

# Object names in the landing store and file names at the publisher; %s is a month as YYYY-MM.
TRIP_PREFIX = "yellow_taxi"
LANDED_TRIP_FILE = "yellow_taxi/%s/yellow_tripdata.parquet"
LANDED_ZONE_FILE = "taxi_zone/taxi_zone_lookup.csv"
LANDED_ZONE_DELIVERIES = "taxi_zone/deliveries"
PUBLISHED_TRIP_FILE = "yellow_tripdata_%s.parquet"

# Globs and regexes for the names above. Unlike $, \z rejects a trailing newline.
LANDED_TRIP_GLOB = "yellow_taxi/*/*.parquet"
PUBLISHED_TRIP_GLOB = "yellow_tripdata_*.parquet"
ANY_TRIP_FILE_PATTERN = r"\Ayellow_taxi/[^/]+/[^/]+\.parquet\z"
MONTHLY_TRIP_FILE_PATTERN = r"\Ayellow_taxi/[0-9]{4}-[0-9]{2}/[^/]+\.parquet\z"
LANDED_TRIP_PATTERN = r"\Ayellow_taxi/([0-9]{4}-[0-9]{2})/yellow_tripdata\.parquet\z"
PUBLISHED_TRIP_PATTERN = r"\Ayellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet\z"


def _extract_or_null(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit(""))


def extract_landed_month(column: str) -> Column:
    """Extract the month from a landed trip file's object name, or return null if the name is nonstandard."""
    return _extract_or_null(column, LANDED_TRIP_PATTERN)


def extract_published_month(column: str = "file_name") -> Column:
    """Extract the month from a published trip file's name, or return null if the name is nonstandard."""
    return _extract_or_null(column, PUBLISHED_TRIP_PATTERN)


def file_month(column: str = "file_path") -> Column:
    """The ``YYYY-MM`` folder of a path of the form ``yellow_taxi/YYYY-MM/<name>``."""
    return substring(column, len(TRIP_PREFIX) + 2, 7)


def month_partition_columns(year_month: Column) -> dict[str, Column]:
    """Split ``YYYY-MM`` into ``year`` and zero-padded ``month`` string columns."""
    return {"year": substring(year_month, 1, 4), "month": substring(year_month, 6, 2)}


def partition_label() -> Column:
    """Format the ``year`` and ``month`` partition columns as ``YYYY-MM``."""
    return concat_ws("-", "year", "month")


def with_file_month_partitions(trips: DataFrame) -> DataFrame:
    """Replace ``file_path`` with ``year`` and ``month`` partition columns derived from its directory."""
    return trips.withColumns(month_partition_columns(file_month())).drop("file_path")


def with_published_month_partitions(published_trips: DataFrame) -> DataFrame:
    """Replace ``file_name`` with ``year`` and ``month`` partition columns, filtering out nonstandard file names."""
    matching_trips = published_trips.filter(
        col("file_name").rlike(PUBLISHED_TRIP_PATTERN)
    )
    year_month = substring("file_name", PUBLISHED_TRIP_FILE.index("%s") + 1, 7)
    return matching_trips.withColumns(month_partition_columns(year_month)).drop(
        "file_name"
    )


def last_delivered_day(trips: DataFrame) -> DataFrame:
    """Return a single row with the ``last_day`` of the latest file month, which is null if there are no trips."""
    latest_file = trips.agg(F.max("file_path").alias("file_path"))
    return latest_file.select(last_day(file_month().cast("date")).alias("last_day"))
