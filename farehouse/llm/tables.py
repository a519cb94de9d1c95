"""Corpus tables used by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# Defaults, applied only if not already set on the session. Arrow batches are kept small because the
# JVM and Python hold several copies of each batch of long texts in memory.
SPARK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: one of ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    for key, value in SPARK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return true for the third of documents held out from training. A null ``doc_id`` is not held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
