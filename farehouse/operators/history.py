"""SCD Type 2 history: each version of a key is a row, valid from ``start_date`` to ``end_date``.

Any number of batches can be applied in one pass using a window partitioned by key. The window expects one row
per key and batch, so callers deduplicate first with an aggregation, which reduces rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)


def mark_as_current(df: DataFrame) -> DataFrame:
    """Mark rows as current versions with no ``end_date``. Expects them to have a ``start_date`` already."""
    return df.withColumns(
        {"end_date": lit(None).cast("timestamp"), "is_current": lit(True)}
    )


def versions_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return a point-in-time snapshot of the versions valid at ``timestamp``."""
    return history.filter(
        (col("start_date") <= timestamp)
        & (col("end_date").isNull() | (timestamp < col("end_date")))
    )


def build_versions(
    records: DataFrame,
    key: str,
    content: str = "row_hash",
    order_by: Sequence[str] = ("start_date",),
) -> DataFrame:
    """Convert each key's successive records into versions with contiguous validity intervals.

    A record starts a new version if it is the key's first, or if ``content`` differs from the previous record.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    is_new_version = (row_number().over(window) == 1) | ~col(content).eqNullSafe(
        lag(content).over(window)
    )
    return (
        records.withColumn("_opens", is_new_version)
        .filter("_opens")
        .drop("_opens")
        .withColumn("end_date", lead("start_date").over(window))
        .withColumn("is_current", col("end_date").isNull())
    )


def merge_versions(
    current: DataFrame, updates: DataFrame, key: str, wins_ties: Column
) -> DataFrame:
    """Merge ``updates`` into the ``current`` versions (one per key), closing changed versions and adding new ones.

    An update older than its key's current version is ignored, as is one with the same timestamp unless
    ``wins_ties`` is true. This makes the merge idempotent.
    """
    columns = [name for name in updates.columns if name in current.columns]
    existing = current.select(
        *columns, lit(True).alias("_stored"), lit(False).alias("_wins")
    )
    current_start = F.max(when(col("_stored"), col("start_date"))).over(
        Window.partitionBy(key)
    )
    applicable = (
        existing.union(updates.select(*columns, lit(False), wins_ties))
        .withColumn("_since", current_start)
        .filter(
            "_stored OR _since IS NULL OR start_date > _since OR (start_date = _since AND _wins)"
        )
        .drop("_stored", "_since")
    )
    return build_versions(applicable, key, order_by=["start_date", "_wins"]).drop(
        "_wins"
    )


def find_history_violations(history: DataFrame, key: str) -> DataFrame:
    """Return SCD Type 2 integrity violations, one row per key, ``start_date`` and ``fault``.

    Rows with the same key and start date are aggregated first, so duplicates cannot skew the window.
    """
    versions = history.groupBy(key, "start_date").agg(
        count("*").alias("version_count"),
        F.max("end_date").alias("end_date"),
        bool_or(col("end_date").isNull()).alias("is_open"),
        bool_or(~col("is_current").eqNullSafe(col("end_date").isNull())).alias(
            "is_misflagged"
        ),
    )
    versions = versions.withColumn(
        "next_start",
        lead("start_date").over(Window.partitionBy(key).orderBy("start_date")),
    )
    checks = {
        "repeated_version": "version_count > 1",
        "wrong_current_flag": "is_misflagged",
        "empty_period": "end_date <= start_date",
        "overlap": "next_start < end_date OR (is_open AND next_start IS NOT NULL)",
        "gap": "NOT is_open AND end_date < next_start",
        "no_current_version": "NOT is_open AND next_start IS NULL",
    }
    violations = array(
        *[when(expr(condition), name) for name, condition in checks.items()]
    )
    violations = when(col(key).isNull(), array(lit("null_key"))).otherwise(violations)
    return versions.select(
        key, "start_date", explode(violations).alias("fault"), "version_count"
    ).filter("fault IS NOT NULL")
