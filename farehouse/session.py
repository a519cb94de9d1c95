"""Session settings, shared scratch space and small helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.files import HadoopFileSystem, escape_glob

T = TypeVar("T")

# Trip timestamps are timezone-naive. They are treated as UTC and written as a Parquet type
# with column statistics, so that time filters can skip row groups.
REQUIRED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults, applied only to keys that are not already set on the session.
TUNING_CONFIG = {
    # A trip is about 25 bytes in Parquet, so Spark's default minimum partition sizes leave cores idle on one month of data.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A trip is eight times larger in memory, and a task that writes many shuffle partitions buffers its entire input.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Each task writes only a few month partitions. One open writer per partition avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # The hex row hash is most of a silver row. Snappy cannot compress it, while Zstandard roughly halves it.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

MAX_CONCURRENT_JOBS = 8

# Exceptions raised by failed Spark actions or file operations, as opposed to programming errors.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results, plus tuning defaults for any unset keys."""
    for key, value in REQUIRED_CONFIG.items():
        spark.conf.set(key, value)
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster that folder would be a
    different one on every machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="farehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    scratch_dir = f"{get_shared_dir(spark)}/farehouse-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, truncating the lineage.

    Prefer this to ``checkpoint`` for large data, which it compresses, and for iterative self-joins: a checkpoint
    inherits its plan's size estimate, and estimates that multiply on every iteration stall the optimizer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` using ``checkpoint`` or ``materialize``, collecting aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize_fn(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
