"""Incremental sessionization of pickups per zone, with support for out-of-order trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import MICROS_PER_MINUTE, week_label
from farehouse.operators.lookup import Lookup
from farehouse.operators.spells import sessionize, merge_sessions
from farehouse.schemas import PICKUP_TIME
from farehouse.session import checkpoint
from farehouse.sinks.layout import Partition, rebalance_for_write
from farehouse.sinks.table import Table
from farehouse.streaming.batches import start_foreach_batch

ZONE_COLUMN = "pulocationid"
PARTITION_COLUMNS = ("first_week",)


def stream_periods(
    trips: DataFrame,
    periods: Table,
    progress: str,
    interval: str | None = None,
    max_gap_minutes: int = 30,
) -> StreamingQuery:
    """Maintain a table of all pickup sessions, including short ones, since a late trip may extend or merge them.

    The table is partitioned by session start week, and its properties record the last week each partition
    covers. A micro-batch reads only the partitions that overlap its weeks and merges only the sessions of
    its own zones. Sessions superseded by a merge are removed when those partitions are overwritten.
    """
    gap_micros = max_gap_minutes * MICROS_PER_MINUTE

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        if periods.has_written(write_id):
            return
        end_weeks = dict(periods.properties())
        updates_df = checkpoint(
            sessionize(batch_df, [ZONE_COLUMN], PICKUP_TIME, gap_micros)
        )
        affected_partitions = _find_overlapping_partitions(
            end_weeks, _week_spans(updates_df, gap_micros)
        )
        if affected_partitions:
            existing_df = periods.read_partitions(affected_partitions)
            batch_zones = Lookup(updates_df.select(ZONE_COLUMN).distinct(), ZONE_COLUMN)
            unmerged_df = (
                batch_zones.matched(existing_df, ZONE_COLUMN)
                .drop(*PARTITION_COLUMNS)
                .unionByName(updates_df)
            )
            updates_df = checkpoint(
                merge_sessions(unmerged_df, [ZONE_COLUMN], gap_micros)
            )
        for first_week, last_week in _week_spans(updates_df, gap_micros):
            end_weeks[first_week] = max(last_week, end_weeks.get(first_week, last_week))
        output_df = rebalance_for_write(
            updates_df.withColumn(*PARTITION_COLUMNS, week_label("first_time")),
            PARTITION_COLUMNS,
        )
        if affected_partitions:
            output_df = output_df.unionByName(
                batch_zones.unmatched(existing_df, ZONE_COLUMN)
            )
        periods.overwrite_partitions(
            output_df,
            PARTITION_COLUMNS,
            also_clear=affected_partitions,
            write_id=write_id,
            properties=end_weeks,
        )

    pickups_df = trips.filter(all_not_null(ZONE_COLUMN, PICKUP_TIME)).select(
        ZONE_COLUMN, PICKUP_TIME
    )
    return start_foreach_batch(pickups_df, write_batch, progress, interval)


def _week_spans(sessions_df: DataFrame, gap_micros: int) -> list[tuple[str, str]]:
    """For each start week, return the last week a pickup could extend a session. Collects only one row per week."""
    last_week = week_label(
        timestamp_micros(unix_micros(F.max("last_time")) + gap_micros)
    )
    return sessions_df.groupBy(week_label("first_time")).agg(last_week).collect()


def _find_overlapping_partitions(
    end_weeks: Mapping[str, str], spans: Sequence[tuple[str, str]]
) -> list[Partition]:
    return [
        (start,)
        for start, end in end_weeks.items()
        if any(start <= last and first <= end for first, last in spans)
    ]


def filter_busy_periods(periods: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the sessions with at least ``min_trips`` pickups."""
    busy_df = periods.filter(col("events") >= min_trips)
    return busy_df.selectExpr(
        ZONE_COLUMN,
        "first_time AS first_pickup",
        "last_time AS last_pickup",
        "events AS trip_count",
    )
