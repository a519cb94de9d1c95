"""Incremental updates to the stored monthly revenue report as file months are added or replaced."""

from pyspark.sql import DataFrame

from farehouse.functions.times import month_label, month_start
from farehouse.reports.revenue import monthly_report, revenue_sums
from farehouse.schemas import MONTH_PARTITIONS, PICKUP_TIME
from farehouse.session import alias_columns
from farehouse.sinks.table import Table


def update_monthly_revenue(
    trips: DataFrame, contributions: Table, report: Table
) -> None:
    """Incrementally update the report from ``trips``, which must contain complete file months.

    Out-of-period rows make a file month span several pickup months, so ``contributions`` stores partial
    aggregates per file month and pickup month. Only the input months' partitions are overwritten, and the
    report is rebuilt from the partial aggregates, so the update is idempotent and reads no other trips.
    Null pickup times are kept in ``contributions`` so that an all-null month still overwrites its partition.
    """
    partial_sums = trips.groupBy(
        *MONTH_PARTITIONS, month_start(PICKUP_TIME).alias("year_month")
    ).agg(*alias_columns(revenue_sums()))
    contributions.overwrite_partitions(
        partial_sums.withColumn("year_month", month_label("year_month")),
        MONTH_PARTITIONS,
    )
    report.replace(
        monthly_report(contributions.read().filter("year_month IS NOT NULL"))
    )
