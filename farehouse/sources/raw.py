"""Raw input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from farehouse.schemas import (
    TRIP_TYPES,
    ZONE_DELIVERY_SCHEMA,
    ZONE_SCHEMA,
    build_schema,
)
from farehouse.session import configure
from farehouse.sources.landed_tables import LANDED_TABLES, is_landing_store
from farehouse.sources.trip_files import MONTHLY_TRIP_GLOB, union_files_by_name

RAW_SCHEMAS: dict[str, StructType] = {
    "trips": build_schema(**TRIP_TYPES, file_path=StringType()),
    "published_trips": build_schema(**TRIP_TYPES, file_name=StringType()),
    "zone_lookup": ZONE_SCHEMA,
    "zone_updates": ZONE_DELIVERY_SCHEMA,
    "zone_csv_lines": build_schema(line_no=LongType(), line_text=StringType()),
    "landing_objects": build_schema(
        object_name=StringType(), size_bytes=LongType(), updated_at=TimestampType()
    ),
    "audited_trips": build_schema(
        audit_id=LongType(), **TRIP_TYPES, finding=StringType()
    ),
}


class RawTables:
    """Reads ``<folder>/<table>.parquet`` with its declared schema, avoiding schema inference from Parquet footers.

    If the folder is a landing store, the trips, zone deliveries and object listing come from its files instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        if name in LANDED_TABLES and is_landing_store(self.spark, self.folder):
            return LANDED_TABLES[name](self.spark, self.folder)
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Like ``read``, but use the merged schema of the source files instead of the declared one."""
        if name in LANDED_TABLES and is_landing_store(self.spark, self.folder):
            return (
                union_files_by_name(self.spark, self.folder, MONTHLY_TRIP_GLOB)
                if name == "trips"
                else self.read(name)
            )
        return self.spark.read.option("mergeSchema", True).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def trips(self) -> DataFrame:
        """All rows of the landed trip files, with their source ``file_path``."""
        return self.read("trips")

    @property
    def published_trips(self) -> DataFrame:
        """All rows currently available from the publisher, with their source ``file_name``."""
        return self.read("published_trips")

    @property
    def zone_lookup(self) -> DataFrame:
        """The first delivery of the zone lookup."""
        return self.read("zone_lookup")

    @property
    def zone_updates(self) -> DataFrame:
        """Subsequent deliveries of the zone lookup, each identified by its ``delivered_at``."""
        return self.read("zone_updates")

    @property
    def zone_deliveries(self) -> DataFrame:
        """All zone lookup deliveries. The first has a null ``delivered_at`` and precedes every dated one."""
        return self.zone_lookup.unionByName(self.zone_updates, allowMissingColumns=True)

    @property
    def zone_csv_lines(self) -> DataFrame:
        """The unparsed lines of the latest zone lookup file."""
        return self.read("zone_csv_lines")

    @property
    def landing_objects(self) -> DataFrame:
        """A snapshot of the landing store's object listing."""
        return self.read("landing_objects")

    @property
    def audited_trips(self) -> DataFrame:
        """Trips audited by inspectors. The ``finding`` is ``ok``, ``meter_fault``, ``fraud``, or null while pending."""
        return self.read("audited_trips")
