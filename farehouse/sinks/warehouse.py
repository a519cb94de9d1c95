"""Standard names and locations of the warehouse tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import create_scratch_dir
from farehouse.sinks.table import Table

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Tables stored at ``<root>/<layer>/<table>`` and named ``<prefix><layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = prefix

    def table(self, table_name: str, location: str | None = None) -> Table:
        """Return the table ``<layer>.<table>``, at its standard location unless ``location`` is given."""
        return Table(
            self.spark,
            location or f"{self.root}/{table_name.replace('.', '/')}",
            self.prefix + table_name,
        )

    def name_of(self, table_name: str) -> str:
        """Return the table's catalog name, registering the table if needed.

        A session without a metastore starts with an empty catalog, so a table missing from the catalog
        is first registered from its standard location.
        """
        table = self.table(table_name)
        if not self.spark.catalog.tableExists(table.name):
            table.register()
        return table.name

    def read(self, table_name: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.read.table(self.name_of(table_name))

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/_streams/{stream_name}"

    @property
    def bronze_trips(self) -> Table:
        return self.table("bronze.trips")

    @property
    def bronze_zone(self) -> Table:
        return self.table("bronze.zone")

    @property
    def silver_trips(self) -> Table:
        return self.table("silver.trips")

    @property
    def silver_zone(self) -> Table:
        return self.table("silver.zone")

    @property
    def fact_trips(self) -> Table:
        return self.table("gold.fact_trips")

    @property
    def zone_rejects(self) -> Table:
        return self.table("silver.zone_rejects")

    @property
    def cleaned_trips(self) -> Table:
        return self.table("silver.trips_cleaned")

    @property
    def quarantine(self) -> Table:
        return self.table("silver.trips_quarantine")


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse in shared scratch space and drop its uniquely named databases on exit.

    Its tables can still be read by location afterwards.
    """
    warehouse = Warehouse(
        spark, create_scratch_dir(spark), prefix=f"scratch_{uuid.uuid4().hex}_"
    )
    try:
        yield warehouse
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {warehouse.prefix}{layer} CASCADE")


def create_scratch_table(spark: SparkSession) -> Table:
    """Return a new table in shared scratch space without registering it in the catalog."""
    return Table(spark, f"{create_scratch_dir(spark)}/table")
