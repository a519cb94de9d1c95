"""Sessionization: group events into sessions in which consecutive events are within a given gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros

from farehouse.functions.times import time_bucket_start


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_micros: int
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket of ``gap_micros`` microseconds.

    Events in one bucket always belong to the same session. They are aggregated before the shuffle, so a
    hot key's row count is bounded by the number of time buckets rather than the number of events.
    """
    bucket = time_bucket_start(unix_micros(time_col), gap_micros).alias("_slot")
    aggregates = [
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        count("*").alias("events"),
    ]
    return events.groupBy(*keys, bucket).agg(*aggregates).drop("_slot")


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap_micros: int
) -> DataFrame:
    """Merge partial sessions (``first_time``, ``last_time``, ``events``) that overlap or are within ``gap_micros``."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("first_time") - unix_micros(max_previous_end) > gap_micros
    )
    return (
        partial_sessions.withColumn("_starts", is_new_session)
        .withColumn("_spell", count_if("_starts").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("_spell")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_micros: int
) -> DataFrame:
    """Return one row per key and session, with its ``first_time``, ``last_time`` and number of ``events``."""
    return merge_sessions(
        build_partial_sessions(events, keys, time_col, gap_micros), keys, gap_micros
    )
