"""Backfills bronze month by month, so that an unreadable file fails only its own month."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from farehouse.bronze.retention import filter_retained_rows
from farehouse.bronze.trips import to_bronze
from farehouse.functions.paths import partition_label
from farehouse.functions.predicates import is_incomplete
from farehouse.functions.times import resolve_timestamp
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import JOB_ERRORS, run_concurrently, create_small_df
from farehouse.sinks.layout import rebalance_for_write
from farehouse.sinks.table import Table
from farehouse.sources.files import HadoopFileSystem
from farehouse.sources.trip_files import (
    list_month_folders,
    month_glob,
    read_landed_trips,
)

log = logging.getLogger(__name__)

LOAD_STATUS_SCHEMA = "file_month string, status string, row_count bigint, incomplete_rows bigint, error string"


def backfill_months(
    landing: str, bronze: Table, status_table: Table, run_time: datetime | None = None
) -> DataFrame:
    """Load every landed month not marked as loaded in the status table, and return the updated statuses.

    Each month's partition is committed atomically. Rows missing a required value are loaded and counted.
    If a run stops before writing the status table, the months it completed are not read again.
    """
    spark, run_time = bronze.spark, resolve_timestamp(run_time)
    loaded = (
        [
            tuple(row)
            for row in status_table.read().filter("status = 'loaded'").collect()
        ]
        if status_table.exists()
        else []
    )
    months = sorted(
        set(list_month_folders(spark, landing)) - {entry[0] for entry in loaded}
    )

    path_table = bronze.unnamed()
    errors = run_concurrently(
        spark,
        [
            partial(_load_month, landing, path_table, month, run_time)
            for month in months
        ],
    )
    if bronze.name and bronze.exists():
        bronze.register()

    counts = _count_rows(
        bronze, [month for month, error in zip(months, errors) if not error]
    )
    entries = [
        (month, "failed" if error else "loaded", *counts.get(month, (0, 0)), error)
        for month, error in zip(months, errors)
    ]
    status_table.replace(
        rebalance_for_write(
            create_small_df(spark, loaded + entries, LOAD_STATUS_SCHEMA)
        )
    )
    return status_table.read()


def _load_month(
    landing: str, bronze: Table, month: str, run_time: datetime
) -> str | None:
    """Load one month. Return an error message on failure, or None on success."""
    empty_files = HadoopFileSystem(bronze.spark, landing).empty_files(
        landing, month_glob(month)
    )
    if empty_files:
        return f"{empty_files[0]} has no bytes"
    try:
        trips_df = to_bronze(
            read_landed_trips(bronze.spark, landing, [month_glob(month)]), run_time
        )
        bronze.overwrite_partitions(
            filter_retained_rows(trips_df, bronze),
            MONTH_PARTITIONS,
            write_id=f"backfill-{month}",
        )
    except JOB_ERRORS as error:
        reason = " ".join(str(error).splitlines()[:2]) or type(error).__name__
        log.warning("could not load %s: %s", month, reason)
        return reason
    return None


def _count_rows(bronze: Table, months: list[str]) -> dict[str, tuple[int, int]]:
    """Return the total and incomplete row counts in bronze for each given month."""
    if not months:
        return {}
    bronze_df = bronze.read_partitions(tuple(month.split("-")) for month in months)
    counts_df = bronze_df.groupBy(partition_label()).agg(
        count("*"), count_if(is_incomplete())
    )
    return {
        month: (row_count, incomplete_count)
        for month, row_count, incomplete_count in counts_df.collect()
    }
