"""Read-only analysis commands."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.functions.times import load_timestamp
from farehouse.operators.history import versions_as_of
from farehouse.quality.zones import trips_without_zone
from farehouse.queries import get_builtin_queries
from farehouse.reports.revenue import monthly_revenue, revenue_by_borough
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.inferred_csv import read_csv_inferred
from farehouse.sources.trip_files import union_files_by_name

FILE_REPORTS = {
    "monthly_revenue": monthly_revenue,
    "revenue_by_borough": revenue_by_borough,
    "unmatched_trips": trips_without_zone,
}


def analyze(
    spark: SparkSession,
    *,
    report: Literal["monthly_revenue", "revenue_by_borough", "unmatched_trips"],
    publisher: str,
    zone_csv: str,
) -> DataFrame:
    """Run a report directly on monthly trip files and a zone lookup file, without a warehouse or declared schema."""
    trips = union_files_by_name(spark, publisher)
    if not trips.columns:
        raise FileNotFoundError(f"there is no trip file in {publisher}")
    zones = read_csv_inferred(spark, zone_csv).withColumn(
        "locationid", col("locationid").try_cast("bigint")
    )
    return FILE_REPORTS[report](trips, zones)


def zones_as_of(
    spark: SparkSession, *, warehouse: str, time: datetime, zones: str = "silver.zone"
) -> DataFrame:
    """Show a point-in-time snapshot of the zones."""
    return versions_as_of(Warehouse(spark, warehouse).read(zones), load_timestamp(time))


def query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a built-in query on a landing store or a directory of raw tables."""
    queries = get_builtin_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query named {name}; the command 'queries' lists them"
        )
    return queries[name](spark, data)
