"""Commands that incrementally refresh small summary tables, reading only the file months that changed."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.estimates.sketches import estimate_distinct_counts, update_month_sketches
from farehouse.functions.paths import with_file_month_partitions
from farehouse.reports.incremental import update_monthly_revenue
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.trip_files import month_glob, read_landed_trips


def _read_months(spark: SparkSession, landing: str, months: str) -> DataFrame:
    return read_landed_trips(spark, landing, [month_glob("{" + months + "}")])


def summarize_revenue(
    spark: SparkSession, *, landing: str, warehouse: str, months: str = "*"
) -> DataFrame:
    """Bring gold.revenue_by_month up to date with some landed months, and show it."""
    tables = Warehouse(spark, warehouse)
    partial_aggregates = tables.table("gold.revenue_by_file_month")
    report = tables.table("gold.revenue_by_month")
    update_monthly_revenue(
        with_file_month_partitions(_read_months(spark, landing, months)),
        partial_aggregates,
        report,
    )
    return report.read().orderBy("year_month", ascending=False)


def summarize_distinct(
    spark: SparkSession, *, landing: str, warehouse: str, months: str = "*"
) -> DataFrame:
    """Bring gold.month_sketches up to date with some landed months, and show the estimated distinct trips."""
    sketches = Warehouse(spark, warehouse).table("gold.month_sketches")
    update_month_sketches(_read_months(spark, landing, months), sketches)
    return estimate_distinct_counts(sketches.read()).orderBy("file_month")
