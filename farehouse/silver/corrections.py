"""Merge reissued and corrected months into the silver trips table."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from farehouse.functions.hashing import with_row_hash
from farehouse.functions.money import cents_to_amount, to_cents, total
from farehouse.functions.paths import (
    LANDED_TRIP_FILE,
    PUBLISHED_TRIP_FILE,
    with_published_month_partitions,
    file_month,
    extract_landed_month,
    partition_label,
    extract_published_month,
)
from farehouse.functions.times import load_timestamp
from farehouse.operators.multisets import count_row_occurrences, find_new_rows
from farehouse.schemas import MONTH_PARTITIONS, TRIP_COLUMNS, TRIP_KEY
from farehouse.session import run_concurrently, create_small_df
from farehouse.sinks.layout import rebalance_for_write, rows_per_partition
from farehouse.sinks.matching import match_tables
from farehouse.sinks.table import Table
from farehouse.sinks.warehouse import create_scratch_table

INSERT_REPORT_SCHEMA = "file_month string, rows_before bigint, rows_offered bigint, rows_inserted bigint, rows_after bigint"


def _with_matching_metadata(
    existing: DataFrame, incoming: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Add ``ingestion_date`` and ``row_hash`` to the incoming rows if the existing rows have those columns."""
    if "ingestion_date" in existing.columns:
        incoming = incoming.withColumn("ingestion_date", load_timestamp(run_time))
    return (
        with_row_hash(incoming, exclude=("ingestion_date", "outcome"))
        if "row_hash" in existing.columns
        else incoming
    )


def _prepare_incoming_trips(published: DataFrame) -> DataFrame:
    return with_published_month_partitions(published).select(
        *TRIP_COLUMNS, *MONTH_PARTITIONS
    )


def insert_new_trips(
    published: DataFrame, silver: Table, run_time: datetime | None = None
) -> DataFrame:
    """Append published trips that are missing from their month partition, and return row counts per month.

    Only the incoming months are compared. New rows are identified against the existing rows, so the
    insert is idempotent.
    """
    spark = silver.spark
    incoming = _prepare_incoming_trips(published)
    existing = silver.read()
    count_jobs = [
        partial(rows_per_partition, df, MONTH_PARTITIONS) for df in (existing, incoming)
    ]
    counts_before, incoming_counts = run_concurrently(spark, count_jobs)

    new_rows = rebalance_for_write(
        find_new_rows(incoming, silver.read_partitions(incoming_counts)),
        MONTH_PARTITIONS,
        bulk=True,
    )
    silver.append(
        _with_matching_metadata(existing, new_rows, run_time), MONTH_PARTITIONS
    )

    counts_after = rows_per_partition(silver.read(), MONTH_PARTITIONS)
    report_rows = [
        (
            "-".join(month),
            counts_before[month],
            incoming_counts[month],
            counts_after[month] - counts_before[month],
            counts_after[month],
        )
        for month in sorted(counts_after)
    ]
    return create_small_df(spark, report_rows, INSERT_REPORT_SCHEMA)


def upsert_corrections(
    published: DataFrame, silver: Table, run_time: datetime | None = None
) -> None:
    """Upsert published rows by trip key, replacing matching rows in any month partition.

    Only keys are shuffled, and only partitions with matched rows are rewritten; other files are untouched.
    Incoming rows get an ``outcome`` of 'replaced' or 'inserted'. Rerunning produces the same trips.
    """
    # Stage the published rows in a table so that they also have row positions for recording matches.
    staging = create_scratch_table(silver.spark)
    layout = silver.layout()
    staging.replace(_prepare_incoming_trips(published), MONTH_PARTITIONS)
    target_matches, source_matches = match_tables(silver, staging, TRIP_KEY)

    unchanged = (
        target_matches.rows.filter(layout.selects(target_matches.partitions))
        .filter("NOT is_matched")
        .drop("is_matched")
    )
    incoming = source_matches.rows.withColumn(
        "outcome", expr("IF(is_matched, 'replaced', 'inserted')")
    ).drop("is_matched")
    if target_matches.are_scattered:
        unchanged = rebalance_for_write(unchanged, MONTH_PARTITIONS, bulk=True)
    if source_matches.are_scattered:
        incoming = rebalance_for_write(incoming, MONTH_PARTITIONS, bulk=True)
    merged = unchanged.unionByName(
        _with_matching_metadata(unchanged, incoming, run_time), allowMissingColumns=True
    )
    silver.append(merged, MONTH_PARTITIONS, also_clear=target_matches.partitions)


def diff_reissued_months(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Return trips whose occurrence count differs between the landed and published versions of a month.

    Months present in both inputs are identified from file names alone, so only their rows are shuffled.
    """
    landed_months = (
        landed.select("file_path").distinct().select(extract_landed_month("file_path"))
    )
    published_months = (
        published.select("file_name").distinct().select(extract_published_month())
    )
    common_months = [
        month
        for (month,) in landed_months.intersect(published_months).collect()
        if month
    ]

    landed_trips = landed.filter(
        col("file_path").isin([LANDED_TRIP_FILE % month for month in common_months])
    )
    published_trips = published.filter(
        col("file_name").isin([PUBLISHED_TRIP_FILE % month for month in common_months])
    )
    occurrence_counts = count_row_occurrences(
        landed_copies=landed_trips.select(
            file_month().alias("file_month"), *TRIP_COLUMNS
        ),
        published_copies=with_published_month_partitions(published_trips).select(
            partition_label().alias("file_month"), *TRIP_COLUMNS
        ),
    )
    return occurrence_counts.filter("landed_copies <> published_copies")


def summarize_changes(differences: DataFrame) -> DataFrame:
    """Summarize ``diff_reissued_months`` output as added, removed and corrected trips, with the net fare change.

    A trip key with both added and removed rows is corrected, and ``changed_columns`` lists the columns that differ.
    """
    count_delta = col("published_copies") - col("landed_copies")

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    changed_column_exprs = [
        when(has_multiple_values(name), name)
        for name in TRIP_COLUMNS
        if name not in TRIP_KEY
    ]
    changes_by_key = differences.groupBy("file_month", *TRIP_KEY).agg(
        when(F.min(count_delta) > 0, "added")
        .when(F.max(count_delta) < 0, "removed")
        .otherwise("corrected")
        .alias("change"),
        concat_ws(", ", *changed_column_exprs).alias("varying"),
        F.sum(count_delta).alias("rows"),
        F.sum(count_delta * to_cents("fare_amount")).alias("fare"),
    )
    changed_columns = when(col("change") == "corrected", col("varying")).alias(
        "changed_columns"
    )
    return changes_by_key.groupBy("file_month", "change", changed_columns).agg(
        count("*").alias("trip_keys"),
        F.sum("rows").alias("row_difference"),
        cents_to_amount(total("fare")).alias("fare_difference"),
    )
