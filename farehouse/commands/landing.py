"""Commands that ingest files into the landing store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.defaults import FIRST_MONTH, MONTHS_PER_RUN
from farehouse.functions.times import load_timestamp, resolve_timestamp
from farehouse.landing.ingestion import ingest_months, offer_in_folder
from farehouse.landing.planning import find_missing_months
from farehouse.landing.store import LandingStore
from farehouse.sources.trip_files import list_landed_files
from farehouse.sources.zone_files import read_zone_csv


def plan_months(
    spark: SparkSession,
    *,
    landing: str,
    month_count: int = MONTHS_PER_RUN,
    first_month: str = FIRST_MONTH,
    run_month: str | None = None,
) -> DataFrame:
    """Show the months missing from the landing store, and which of them the next run will ingest."""
    return find_missing_months(
        list_landed_files(spark, landing), first_month, run_month, month_count
    )


def ingest_trips(
    spark: SparkSession,
    *,
    publisher: str,
    landing: str,
    month_count: int = MONTHS_PER_RUN,
    first_month: str = FIRST_MONTH,
    run_month: str | None = None,
) -> DataFrame:
    """Ingest the next missing months of trips, and show each month's status."""
    available_files = offer_in_folder(spark, publisher)
    return ingest_months(
        available_files,
        LandingStore(spark, landing),
        month_count,
        first_month,
        run_month,
    )


def ingest_zones(
    spark: SparkSession,
    *,
    zone_csv: str,
    landing: str,
    run_time: datetime | None = None,
) -> None:
    """Land a zone lookup file as the latest version, and save its rows as a delivery timestamped with the run time."""
    store = LandingStore(spark, landing)
    run_time = resolve_timestamp(run_time)
    landed_df = read_zone_csv(spark, store.copy_zone_csv(zone_csv, run_time))
    store.land_deliveries(
        landed_df.withColumn("delivered_at", load_timestamp(run_time))
    )
