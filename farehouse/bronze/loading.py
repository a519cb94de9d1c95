"""Loads landed files into bronze, as either a full refresh or an exactly-once incremental load.

Both modes maintain a manifest of loaded files with their size and modification time. A load first writes the next
manifest version, then commits a reference to that version along with the data. Only the referenced version is used,
so a failure between the two steps cannot lose or duplicate rows.
"""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from farehouse.bronze.retention import filter_retained_rows
from farehouse.bronze.trips import to_bronze
from farehouse.functions.money import exact_sum
from farehouse.functions.paths import (
    MONTHLY_TRIP_FILE_PATTERN,
    with_file_month_partitions,
    file_month,
)
from farehouse.functions.times import resolve_timestamp
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import JOB_ERRORS, run_concurrently, create_small_df
from farehouse.sinks.table import Table
from farehouse.sources.files import escape_glob
from farehouse.sources.trip_files import describe_landed_files, read_landed_trips

log = logging.getLogger(__name__)

LOAD_MANIFEST = "loaded_files"
LOAD_MANIFEST_SCHEMA = "file_path string, size_bytes bigint, modified_millis bigint, ingestion_date timestamp"
REPORT_SCHEMA = "file_path string, status string, reason string"


def load_trips(
    landing: str, bronze: Table, run_time: datetime | None = None
) -> DataFrame:
    """Rebuild bronze and its manifest from all landed trip files, and return the same report as ``append_new_files``.

    An unreadable file fails the rebuild, because skipping it could drop rows currently in the table.
    """
    files = _compare_with_manifest(
        landing, create_small_df(bronze.spark, [], LOAD_MANIFEST_SCHEMA)
    ).collect()
    return _load(landing, bronze, files, None, resolve_timestamp(run_time))


def append_new_files(
    landing: str, bronze: Table, run_time: datetime | None = None
) -> DataFrame:
    """Append new files, and reload any month in which a previously loaded file was modified.

    Reports each new or modified file as ``loaded``, or as ``failed`` with a ``reason``: ``empty``, ``unreadable``,
    ``misplaced`` (outside a month directory), ``hidden_name`` (ignored by Spark), or ``month_incomplete`` (modified,
    but another loaded file in its month cannot be reread). Failed files do not block other files
    and are retried on the next run. Rows from files deleted from the landing store are retained.

    Rejects a table that another job has added rows to, since its source files are unknown.
    """
    manifest = read_load_manifest(bronze)
    run_time = resolve_timestamp(run_time)
    # Collect file metadata to the driver only for months with pending files.
    month_is_due = F.max("is_due").over(Window.partitionBy("month"))
    files = (
        _compare_with_manifest(landing, manifest)
        .withColumn("month_is_due", month_is_due)
        .filter("month_is_due")
        .collect()
    )
    try:
        return _load(landing, bronze, files, manifest, run_time)
    except JOB_ERRORS:
        spark = bronze.spark
        paths = [file.file_path for file in _plan_load(files, ())[0]]
        readable = run_concurrently(
            spark, [partial(_is_readable, spark, landing, path) for path in paths]
        )
        if all(readable):
            raise
    unreadable = {path for path, is_readable in zip(paths, readable) if not is_readable}
    return _load(landing, bronze, files, manifest, run_time, unreadable)


def read_load_manifest(bronze: Table) -> DataFrame:
    """Read the manifest of files loaded into ``bronze``."""
    version = bronze.properties().get(LOAD_MANIFEST)
    if version:
        return bronze.side_table(LOAD_MANIFEST).read(version)
    if bronze.exists() and bronze.partitions():
        raise ValueError(
            f"{bronze.location} holds rows, but there is no record of the files they came from"
        )
    return create_small_df(bronze.spark, [], LOAD_MANIFEST_SCHEMA)


def summarize_loads(bronze: Table) -> DataFrame:
    """Return the file count, row count and total fare that each run added to each month."""
    load_keys = [*MONTH_PARTITIONS, "ingestion_date"]
    file_counts = (
        with_file_month_partitions(read_load_manifest(bronze))
        .groupBy(*load_keys)
        .agg(count("*").alias("file_count"))
    )
    metrics = count("*").alias("row_count"), exact_sum("fare_amount").alias(
        "total_fare_amount"
    )
    return file_counts.join(bronze.read().groupBy(*load_keys).agg(*metrics), load_keys)


def _compare_with_manifest(landing: str, manifest: DataFrame) -> DataFrame:
    """Full-join landed files to the manifest, adding ``month``, ``flaw`` (error) and ``is_due`` (new or modified)."""
    loaded_df = manifest.selectExpr(
        "file_path", "struct(size_bytes, modified_millis) AS as_loaded"
    )
    files_df = describe_landed_files(manifest.sparkSession, landing).join(
        loaded_df, "file_path", "full"
    )
    failure_reason = (
        when(isnull("size_bytes"), "gone")
        .when(~col("file_path").rlike(MONTHLY_TRIP_FILE_PATTERN), "misplaced")
        .when(col("size_bytes") > 0, None)
        .when(col("file_path").rlike(r"/[_.][^/]*\z"), "hidden_name")
        .otherwise("empty")
    )
    is_due = expr(
        "size_bytes IS NOT NULL AND as_loaded IS DISTINCT FROM struct(size_bytes, modified_millis)"
    )
    return files_df.withColumns(
        {"month": file_month(), "flaw": failure_reason, "is_due": is_due}
    )


def _plan_load(
    files: list[Row], unreadable: Collection[str]
) -> tuple[list[Row], set[str], dict[str, str]]:
    """Return the files to load, the months to overwrite, and failure reasons for the remaining pending files."""
    errors = {file.file_path: file.flaw for file in files if file.flaw} | dict.fromkeys(
        unreadable, "unreadable"
    )
    incomplete_months = {
        file.month for file in files if file.as_loaded and file.file_path in errors
    }
    modified_files = [file for file in files if file.is_due and file.as_loaded]
    errors = {
        file.file_path: "month_incomplete"
        for file in modified_files
        if file.month in incomplete_months
    } | errors
    reload_months = {file.month for file in modified_files} - incomplete_months
    files_to_load = [
        file
        for file in files
        if (file.is_due or file.month in reload_months) and file.file_path not in errors
    ]
    pending_paths = {file.file_path for file in files if file.is_due}
    return (
        files_to_load,
        reload_months,
        {path: reason for path, reason in errors.items() if path in pending_paths},
    )


def _load(
    landing: str,
    bronze: Table,
    files: list[Row],
    manifest: DataFrame | None,
    run_time: datetime,
    unreadable: Collection[str] = (),
) -> DataFrame:
    """Plan and run the load for ``files``. If ``manifest`` is None, overwrite the whole table."""
    spark, (files_to_load, reload_months, failures) = bronze.spark, _plan_load(
        files, unreadable
    )
    if files_to_load or manifest is None or not bronze.exists():
        entries = [
            (file.file_path, file.size_bytes, file.modified_millis, run_time)
            for file in files_to_load
        ]
        entries = create_small_df(spark, entries, LOAD_MANIFEST_SCHEMA).coalesce(1)
        write = bronze.replace
        if manifest is not None:
            entries = (
                manifest.filter(~file_month().isin(reload_months))
                .union(entries)
                .hint("rebalance")
            )
            write = partial(
                bronze.append,
                also_clear=[tuple(month.split("-")) for month in reload_months],
            )
        manifest_table = bronze.side_table(LOAD_MANIFEST)
        manifest_table.replace(entries)
        landed_df = read_landed_trips(
            spark, landing, [escape_glob(file.file_path) for file in files_to_load]
        )
        write(
            filter_retained_rows(to_bronze(landed_df, run_time), bronze),
            MONTH_PARTITIONS,
            properties={LOAD_MANIFEST: manifest_table.version()},
        )

    for path, reason in failures.items():
        log.warning("%s was not loaded: %s", path, reason)
    report = [(file.file_path, "loaded", None) for file in files_to_load]
    return create_small_df(
        spark,
        report + [(path, "failed", reason) for path, reason in failures.items()],
        REPORT_SCHEMA,
    )


def _is_readable(spark: SparkSession, landing: str, path: str) -> bool:
    try:
        read_landed_trips(spark, landing, [escape_glob(path)]).write.format(
            "noop"
        ).mode("append").save()
    except JOB_ERRORS:
        return False
    return True
