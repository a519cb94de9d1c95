"""Registers the stored bronze and silver tables in the catalog for SQL access."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from farehouse.functions.money import total
from farehouse.sinks.warehouse import Warehouse

# Maps each published table to its zone ID column.
PUBLISHED_TABLES = {
    "bronze.trips": "pulocationid",
    "bronze.zone": "locationid",
    "silver.trips": "pulocationid",
    "silver.zone": "location_id",
}


def publish_tables(warehouse: Warehouse) -> DataFrame:
    """Register the four external tables, and report their row, column and zone counts as read through the catalog."""
    reports = []
    for table_name, zone_column in PUBLISHED_TABLES.items():
        table = warehouse.table(table_name)
        table.register()
        published_df = warehouse.spark.read.table(table.name)
        reports.append(
            published_df.groupBy(zone_column)
            .count()
            .agg(
                lit(table_name).alias("table_name"),
                total("count").alias("row_count"),
                lit(len(published_df.columns)).alias("column_count"),
                count(zone_column).alias("location_count"),
            )
        )
    return reduce(DataFrame.union, reports)
