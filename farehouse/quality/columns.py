"""Column-level checks: nulls in required columns, profiling and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from farehouse.functions.paths import file_month
from farehouse.functions.times import MICROS_PER_SECOND
from farehouse.operators.gathering import apply_per_key
from farehouse.operators.ranking import with_running_totals
from farehouse.schemas import TRIP_SCHEMA
from farehouse.session import checkpoint, alias_columns

DRIFT_COLUMNS = ("fare_amount", "trip_distance", "tip_amount")


def count_required_nulls(
    df: DataFrame, table_name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Count the nulls in each required column in a single pass."""
    counts = df.agg(
        count("*").alias("row_count"),
        *[count_if(isnull(name)).alias(name) for name in required_columns],
    )
    return counts.unpivot(
        "row_count", list(required_columns), "column_name", "null_count"
    ).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        (col("null_count") == 0).alias("passed"),
    )


def _typed_value_sql(field: StructField) -> str:
    """Return SQL for a (BIGINT, DOUBLE, STRING) triple with the field stored losslessly in one and NULL in the rest."""
    bigint_sql = "CAST(NULL AS BIGINT)"
    double_sql = "CAST(NULL AS DOUBLE)"
    string_sql = "CAST(NULL AS STRING)"
    if isinstance(field.dataType, StringType):
        string_sql = field.name
    elif isinstance(field.dataType, DoubleType):
        double_sql = field.name
    elif isinstance(field.dataType, TimestampType):
        bigint_sql = f"unix_micros({field.name})"
    else:
        bigint_sql = f"CAST({field.name} AS BIGINT)"
    return f"{bigint_sql}, {double_sql}, {string_sql}"


def _unpivot_columns(trips: DataFrame, column_indices: Sequence[int]) -> DataFrame:
    """Unpivot the columns at ``column_indices`` in the trip schema into one row per trip and column."""
    stack_args = ", ".join(
        f"{index}, {_typed_value_sql(TRIP_SCHEMA[index])}" for index in column_indices
    )
    stack_sql = (
        f"stack({len(column_indices)}, {stack_args}) AS (place, whole, fraction, text)"
    )
    return trips.withColumn("file_month", file_month()).selectExpr(
        "file_month", stack_sql
    )


def _count_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*cells.columns).agg(count("*").alias("copies"))


def profile_columns(trips: DataFrame) -> DataFrame:
    """Return the row count, null count, exact distinct count, min and max of every trip column per file month.

    Low-cardinality codes and amounts are partially aggregated before the shuffle. Timestamps are nearly unique, so
    they are aggregated after it, using as many tasks as needed. Both shuffle keys include the value, which avoids
    skew from large months. Timestamps are reported as Unix epoch seconds.
    """
    timestamp_indices = [
        index
        for index, field in enumerate(TRIP_SCHEMA)
        if isinstance(field.dataType, TimestampType)
    ]
    other_indices = [
        index for index in range(len(TRIP_SCHEMA)) if index not in timestamp_indices
    ]
    timestamp_counts = apply_per_key(
        _unpivot_columns(trips, timestamp_indices),
        ["file_month", "whole"],
        _count_values,
    )
    value_counts = _count_values(_unpivot_columns(trips, other_indices)).unionByName(
        timestamp_counts
    )
    numeric_value = coalesce(
        "fraction",
        col("whole")
        / when(col("place").isin(timestamp_indices), MICROS_PER_SECOND).otherwise(1),
    )
    is_null = expr("whole IS NULL AND fraction IS NULL AND text IS NULL")
    metrics = {
        "row_count": F.sum("copies"),
        "null_count": F.sum(when(is_null, col("copies")).otherwise(0)),
        "distinct_count": count_if(~is_null),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    column_name = lit(TRIP_SCHEMA.names)[col("place")].alias("column_name")
    return (
        value_counts.groupBy("file_month", "place")
        .agg(*alias_columns(metrics))
        .select("file_month", column_name, *metrics)
    )


def compute_value_drift(
    trips: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between successive file months."""
    histogram = checkpoint(
        trips.select(file_month().alias("month"), *columns)
        .unpivot("month", list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "month", "value")
        .agg(count("*").alias("copies"))
    )

    # Explode each (current, previous) pair into one row per month. With two rows per column and calendar
    # month this is small enough to broadcast at any data size.
    month_pairs = (
        histogram.select("column_name", col("month").alias("file_month"))
        .distinct()
        .withColumn(
            "previous_month",
            lag("file_month").over(
                Window.partitionBy("column_name").orderBy("file_month")
            ),
        )
        .filter("previous_month IS NOT NULL")
        .withColumn("month", explode(array("file_month", "previous_month")))
    )

    pair_key = ["column_name", "file_month", "previous_month"]
    paired_counts = (
        histogram.join(broadcast(month_pairs), ["column_name", "month"])
        .groupBy(*pair_key, "value")
        .agg(
            expr("sum(IF(month = file_month, copies, 0)) AS now"),
            expr("sum(IF(month = previous_month, copies, 0)) AS before"),
        )
    )
    cdf_difference = F.abs(
        col("running_now") / col("group_now")
        - col("running_before") / col("group_before")
    )
    return (
        with_running_totals(paired_counts, pair_key, ["value"], ["now", "before"])
        .groupBy(*pair_key)
        .agg(
            F.sum("now").alias("value_count"),
            F.max(cdf_difference).alias("max_share_gap"),
        )
    )
