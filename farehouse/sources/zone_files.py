"""Readers for the zone lookup in the landing store."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from farehouse.functions.paths import LANDED_ZONE_DELIVERIES, LANDED_ZONE_FILE
from farehouse.functions.times import load_timestamp
from farehouse.schemas import ZONE_DELIVERY_SCHEMA, ZONE_SCHEMA
from farehouse.session import configure, create_small_df
from farehouse.sources.files import HadoopFileSystem, escape_glob, name_of
from farehouse.sources.inferred_csv import INTEGER_PATTERN
from farehouse.sources.options import CSV_OPTIONS, STRICT_OPTIONS
from farehouse.sources.streams import stream_files

DELIVERY_GLOB = f"{LANDED_ZONE_DELIVERIES}/*"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV with the declared schema, matching fields by position and skipping the header.

    The location ID is cast explicitly because Spark's CSV reader would also accept non-ASCII digits.
    """
    string_schema = ", ".join(f"{name} string" for name in ZONE_SCHEMA.names)
    raw_df = (
        spark.read.schema(string_schema)
        .options(header=True, **CSV_OPTIONS)
        .csv(escape_glob(path))
    )
    location_id = col("locationid").try_cast(ZONE_SCHEMA["locationid"].dataType)
    return raw_df.withColumn(
        "locationid", when(col("locationid").rlike(INTEGER_PATTERN), location_id)
    )


def read_landed_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Read all landed zone lookup deliveries. The first may have a null ``delivered_at``.

    Unless already archived, the lookup CSV is included as a delivery dated by its modification time.
    """
    fs = HadoopFileSystem(configure(spark), landing)
    fs.require(landing)
    deliveries_df = create_small_df(spark, [], ZONE_DELIVERY_SCHEMA)
    if fs.has_match(landing, DELIVERY_GLOB):
        reader = spark.read.schema(ZONE_DELIVERY_SCHEMA).options(**STRICT_OPTIONS)
        deliveries_df = reader.parquet(f"{escape_glob(landing)}/{DELIVERY_GLOB}")
    if csv_mtime := _get_unarchived_csv_mtime(fs, landing):
        latest_df = read_zone_csv(spark, f"{landing}/{LANDED_ZONE_FILE}")
        deliveries_df = deliveries_df.union(
            latest_df.withColumn("delivered_at", load_timestamp(csv_mtime))
        )
    return deliveries_df


def fingerprint_landed_deliveries(spark: SparkSession, landing: str) -> str:
    """Return a hash of the file listing that changes whenever a delivery lands. Raise if none has landed."""
    fs = HadoopFileSystem(spark, landing)
    names = list(map(name_of, fs.glob(landing, DELIVERY_GLOB)))
    csv_mtime = _get_unarchived_csv_mtime(fs, landing)
    if not (names or csv_mtime):
        raise FileNotFoundError(f"no zone lookup has landed in {landing}")
    return hashlib.sha256(f"{names} {csv_mtime}".encode()).hexdigest()


def stream_landed_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Stream archived deliveries. Each lands with a single rename, so a micro-batch never sees a partial one."""
    return stream_files(spark, landing, DELIVERY_GLOB, ZONE_DELIVERY_SCHEMA)


def _get_unarchived_csv_mtime(fs: HadoopFileSystem, landing: str) -> datetime | None:
    path = f"{landing}/{LANDED_ZONE_FILE}"
    if not fs.exists(path):
        return None
    mtime = fs.modified_at(path)
    return (
        None
        if fs.has_match(landing, f"{LANDED_ZONE_DELIVERIES}/{mtime:%Y%m%dT%H%M%S}*")
        else mtime
    )
