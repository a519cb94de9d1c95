"""Readers for trip files in the landing store and at the publisher.

A trip "file" is either a single Parquet object or a folder of that name containing Parquet part files,
which is used for months too large for one task. All readers support both layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from farehouse.functions.paths import LANDED_TRIP_GLOB, PUBLISHED_TRIP_GLOB, TRIP_PREFIX
from farehouse.schemas import TRIP_SCHEMA
from farehouse.session import configure, create_small_df
from farehouse.sources.files import HadoopFileSystem, escape_glob, name_of
from farehouse.sources.options import STRICT_OPTIONS
from farehouse.sources.streams import stream_files

MONTH_FOLDER_GLOB = f"{TRIP_PREFIX}/[0-9][0-9][0-9][0-9]-[0-9][0-9]"
MONTHLY_TRIP_GLOB = f"{MONTH_FOLDER_GLOB}/*.parquet"

# Number of segments in a landed trip file's relative path: prefix, month and file name.
LANDED_DEPTH = 3


def _relative_path(spark: SparkSession, root: str, depth: int) -> Column:
    """Return the first ``depth`` segments of the source path under ``root``, percent-encoded as Spark reports it."""
    prefix = HadoopFileSystem(spark, root).encoded(root).rstrip("/") + "/"
    return expr(
        f"substring_index(substring(_metadata.file_path, {len(prefix) + 1}), '/', {depth})"
    )


def _read_files(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str],
    schema: StructType,
    path_column: str,
    depth: int,
) -> DataFrame:
    fs = HadoopFileSystem(configure(spark), root)
    fs.require(root)
    if not any(fs.has_match(root, pattern) for pattern in patterns):
        return create_small_df(spark, [], schema).withColumn(path_column, lit(""))
    paths = [f"{escape_glob(root)}/{pattern}" for pattern in patterns]
    df = spark.read.schema(schema).options(**STRICT_OPTIONS).parquet(*paths)
    return df.withColumn(path_column, _relative_path(spark, root, depth))


def month_glob(month: str) -> str:
    """Return the glob pattern for one month's trip files, relative to the landing store."""
    return f"{TRIP_PREFIX}/{month}/*.parquet"


def list_month_folders(spark: SparkSession, landing: str) -> list[str]:
    """List the landing store's ``YYYY-MM`` folders that contain a trip file, in ascending order."""
    fs = HadoopFileSystem(spark, landing)
    fs.require(landing)
    months = map(name_of, fs.glob(landing, MONTH_FOLDER_GLOB))
    return [month for month in months if fs.has_match(landing, month_glob(month))]


def list_landed_names(
    spark: SparkSession, landing: str, pattern: str = LANDED_TRIP_GLOB
) -> list[str]:
    """List matching trip file paths relative to the landing store, including empty files. No file is opened."""
    return [
        "/".join(path.split("/")[-LANDED_DEPTH:])
        for path in HadoopFileSystem(spark, landing).glob(landing, pattern)
    ]


def list_landed_files(
    spark: SparkSession, landing: str, pattern: str = LANDED_TRIP_GLOB
) -> DataFrame:
    """Return the result of ``list_landed_names`` as a DataFrame with one ``object_name`` per file."""
    return create_small_df(
        spark,
        [(name,) for name in list_landed_names(spark, landing, pattern)],
        "object_name string",
    )


def describe_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Return each trip file's ``file_path``, ``size_bytes`` and ``modified_millis`` without opening it.

    A folder of part files counts as one file. Files that Spark skips because they are hidden or empty have size 0.
    """
    fs = HadoopFileSystem(configure(spark), landing)
    fs.require(landing)
    files_df = list_landed_files(spark, landing).selectExpr(
        "object_name AS file_path", "0L AS size", "0L AS millis"
    )
    if fs.has_match(landing, LANDED_TRIP_GLOB):
        root = fs.qualified(landing)
        listing_df = spark.read.format("binaryFile").load(
            f"{escape_glob(root)}/{LANDED_TRIP_GLOB}"
        )
        path_expr = (
            f"substring_index(substring(path, {len(root) + 2}), '/', {LANDED_DEPTH})"
        )
        files_df = files_df.union(
            listing_df.selectExpr(path_expr, "length", "unix_millis(modificationTime)")
        )
    return files_df.groupBy("file_path").agg(
        F.sum("size").alias("size_bytes"), F.max("millis").alias("modified_millis")
    )


def read_landed_trips(
    spark: SparkSession,
    landing: str,
    patterns: Sequence[str] = (MONTHLY_TRIP_GLOB,),
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Read the matching files with the declared schema, adding each row's source ``file_path``.

    Columns are matched by name, case-insensitively. Columns missing from a file are null.
    """
    return _read_files(spark, landing, patterns, schema, "file_path", LANDED_DEPTH)


def stream_landed_trips(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream unprocessed and newly landed trip files, with the same columns as ``read_landed_trips``."""
    trips_df = stream_files(
        spark, landing, MONTHLY_TRIP_GLOB, TRIP_SCHEMA, max_files_per_trigger
    )
    return trips_df.withColumn(
        "file_path", _relative_path(spark, landing, LANDED_DEPTH)
    )


def union_files_by_name(
    spark: SparkSession, folder: str, pattern: str = PUBLISHED_TRIP_GLOB
) -> DataFrame:
    """Read the matching files into one DataFrame, merging their schemas.

    Columns are matched by name. Columns missing from a file are null for its rows.
    """
    paths = HadoopFileSystem(configure(spark), folder).glob(folder, pattern)
    if not paths:
        return spark.range(0).drop("id")
    return spark.read.options(mergeSchema="true", **STRICT_OPTIONS).parquet(
        *map(escape_glob, paths)
    )


def read_published_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the publisher's trip files with the declared schema, adding each row's source ``file_name``."""
    return _read_files(
        spark, folder, [PUBLISHED_TRIP_GLOB], TRIP_SCHEMA, "file_name", depth=1
    )
