"""Expose a landing store as raw tables, so that the built-in queries can run on it directly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    replace,
    substring_index,
    url_decode,
)

from farehouse.functions.paths import TRIP_PREFIX
from farehouse.sources.files import HadoopFileSystem, escape_glob
from farehouse.sources.trip_files import list_landed_files, read_landed_trips
from farehouse.sources.zone_files import read_landed_deliveries


def is_landing_store(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the landing prefix for trip files."""
    return HadoopFileSystem(spark, folder).exists(f"{folder}/{TRIP_PREFIX}")


def _read_trips(spark: SparkSession, landing: str) -> DataFrame:
    # Escape plus signs, which URL decoding would otherwise turn into spaces.
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    return read_landed_trips(spark, landing).withColumn("file_path", decoded_path)


def _is_first_delivery(deliveries_df: DataFrame) -> Column:
    """Return a predicate matching the undated delivery, or the earliest one if all are dated."""
    earliest_df = (
        deliveries_df.select("delivered_at")
        .orderBy(asc_nulls_first("delivered_at"))
        .limit(1)
    )
    return col("delivered_at").eqNullSafe(earliest_df.scalar())


def _read_zone_lookup(spark: SparkSession, landing: str) -> DataFrame:
    deliveries_df = read_landed_deliveries(spark, landing)
    return deliveries_df.filter(_is_first_delivery(deliveries_df)).drop("delivered_at")


def _read_zone_updates(spark: SparkSession, landing: str) -> DataFrame:
    deliveries_df = read_landed_deliveries(spark, landing)
    return deliveries_df.filter(~_is_first_delivery(deliveries_df))


def _list_landing_objects(spark: SparkSession, landing: str) -> DataFrame:
    """List the objects under the trip prefix without opening them. A folder of part files counts as one object."""
    root = HadoopFileSystem(spark, landing).qualified(landing)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    part_files_df = reader.load(f"{escape_glob(root)}/{TRIP_PREFIX}").select(
        substring_index(expr(f"substring(path, {len(root) + 2})"), "/", 3).alias(
            "object_name"
        ),
        "length",
        "modificationTime",
    )
    # Spark's listing omits empty files, so add them back for audits to detect.
    all_files_df = part_files_df.unionByName(
        list_landed_files(spark, landing), allowMissingColumns=True
    )
    return all_files_df.groupBy("object_name").agg(
        coalesce(F.sum("length"), lit(0)).alias("size_bytes"),
        F.max("modificationTime").alias("updated_at"),
    )


LANDED_TABLES = {
    "trips": _read_trips,
    "zone_lookup": _read_zone_lookup,
    "zone_updates": _read_zone_updates,
    "landing_objects": _list_landing_objects,
}
