"""Streaming source for Parquet files arriving in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.session import configure
from farehouse.sources.files import GLOB_CHARACTER, HadoopFileSystem, escape_glob
from farehouse.sources.options import STRICT_OPTIONS


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files matching ``pattern`` under ``folder`` as they arrive. An empty pattern matches all files.

    If one path in a micro-batch contains a glob metacharacter, Spark reads the batch's other files twice.
    This function therefore raises ``ValueError`` if such a path exists at startup.
    """
    fs = HadoopFileSystem(configure(spark), folder)
    root, (prefix, wildcard, suffix) = fs.qualified(folder), pattern.rpartition("*")
    unsafe_paths = (
        fs.glob(root, f"{prefix}*{GLOB_CHARACTER}*{suffix}") if wildcard else []
    )
    if unsafe_paths or escape_glob(root) != root:
        raise ValueError(
            f"cannot stream {(unsafe_paths or [root])[0]}: rename it without brackets, braces or wildcards"
        )

    # A copied file keeps its original modification time, and by default a stream skips files older than a week.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", **STRICT_OPTIONS
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{pattern}")
