"""Inspect landed data: audit the file listing, preview files, and profile files and tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from farehouse.functions.paths import ANY_TRIP_FILE_PATTERN, LANDED_TRIP_PATTERN
from farehouse.functions.times import hour_start
from farehouse.operators.lookup import Lookup
from farehouse.operators.ranking import nulls_last, top_n_per_group
from farehouse.schemas import PICKUP_TIME, TRIP_COLUMNS, TRIP_SORT_COLUMNS
from farehouse.session import create_small_df
from farehouse.sources.inferred_csv import infer_type


def audit_listing(listing: DataFrame, trips: DataFrame) -> DataFrame:
    """Reconcile the listed trip files with the rows read to detect empty and unlisted files."""
    trip_files = listing.filter(col("object_name").rlike(ANY_TRIP_FILE_PATTERN))
    listed_files = trip_files.withColumnRenamed("object_name", "file_path")
    row_counts = trips.groupBy("file_path").agg(count("*").alias("row_count"))
    status = (
        when(isnull("size_bytes"), "unlisted")
        .when(isnull("row_count"), "no_rows")
        .otherwise("ok")
    )
    return listed_files.join(row_counts, "file_path", "full").select(
        "file_path",
        status.alias("status"),
        col("file_path").rlike(LANDED_TRIP_PATTERN).alias("is_standard_name"),
        "size_bytes",
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def preview_files(trips: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the ``num_rows`` earliest trips in each file, breaking ties on the remaining columns.

    A first pass counts trips per file and hour, so only rows from each file's earliest hours need sorting.
    """
    join_key = struct("file_path", hour_start(PICKUP_TIME).alias("hour"))
    hourly_counts = trips.groupBy(
        "file_path", hour_start(PICKUP_TIME).alias("hour")
    ).agg(count("*").alias("trips"))
    running_total = F.sum("trips").over(
        Window.partitionBy("file_path").orderBy(asc_nulls_last("hour"))
    )
    first_hours = hourly_counts.withColumn(
        "earlier", running_total - col("trips")
    ).filter(col("earlier") < num_rows)
    candidates = Lookup(
        first_hours.select(struct("file_path", "hour").alias("key")), "key"
    ).matched(trips, join_key)
    first_rows = top_n_per_group(
        candidates, ["file_path"], nulls_last(TRIP_SORT_COLUMNS), num_rows, "row_no"
    )
    return first_rows.select("file_path", "row_no", *TRIP_COLUMNS)


def describe_csv(header: Sequence[str], records: DataFrame) -> DataFrame:
    """Return the inferred type and the row, null and distinct counts for each column of a CSV read as strings."""
    columns = create_small_df(
        records.sparkSession, enumerate(header), "place int, column_name string"
    )
    fields = records.select(
        posexplode(array(*records.columns).cast("array<string>")).alias("place", "text")
    )
    value_counts = fields.groupBy("place", "text").agg(count("*").alias("copies"))
    profile = value_counts.groupBy("place").agg(
        infer_type("text").alias("inferred_type"),
        F.sum("copies").alias("row_count"),
        expr("sum(copies) FILTER (WHERE text IS NULL) AS null_count"),
        count("text").alias("distinct_count"),
    )
    return columns.join(profile, "place", "left").selectExpr(
        "place + 1 AS column_position",
        "column_name",
        "coalesce(inferred_type, 'text') AS inferred_type",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ],
    )


def get_table_shapes(**tables: DataFrame) -> DataFrame:
    """Return each table's row and column counts. For Parquet, both come from metadata alone."""
    shapes = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes)
