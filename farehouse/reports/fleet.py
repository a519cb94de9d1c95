"""Fleet utilization reports: concurrent trips and occupied time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
)

from farehouse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    time_bucket_start,
)
from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME


def _trip_intervals(trips: DataFrame, *columns: str) -> DataFrame:
    """Return ``start`` and ``finish`` in epoch microseconds for trips with a positive duration of at most one day."""
    start = unix_micros(PICKUP_TIME).alias("start")
    finish = unix_micros(DROPOFF_TIME).alias("finish")
    return trips.select(*columns, start, finish).filter(
        f"finish > start AND finish <= start + {MICROS_PER_DAY}"
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the earliest time it was reached.

    Uses a sweep line over +1 and -1 deltas. A trip that crosses midnight emits another +1 at midnight,
    so days are independent. Running totals are computed within each minute and then across a day's
    minutes, so no task has to sort a full day of trips.
    """
    deltas = (
        _trip_intervals(trips)
        .withColumn(
            "midnight", time_bucket_start(col("start"), MICROS_PER_DAY) + MICROS_PER_DAY
        )
        .selectExpr(
            "stack(3, start, 1, finish, -1, IF(finish >= midnight, midnight, NULL), 1) AS (instant, step)"
        )
        .filter("instant IS NOT NULL")
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
    )

    earliest_peak = expr("max(struct(level, -instant AS earliness))")
    minute_peaks = (
        deltas.withColumn(
            "minute", time_bucket_start(col("instant"), MICROS_PER_MINUTE)
        )
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("minute").orderBy("instant"))
        )
        .groupBy("minute")
        .agg(F.sum("step").alias("step"), earliest_peak.alias("peak"))
        .withColumn("calendar_date", to_date(timestamp_micros("minute")))
    )
    active_at_minute_start = F.sum("step").over(
        Window.partitionBy("calendar_date").orderBy("minute")
    ) - col("step")
    return (
        minute_peaks.withColumns(
            {
                "level": active_at_minute_start + col("peak.level"),
                "instant": -col("peak.earliness"),
            }
        )
        .groupBy("calendar_date")
        .agg(earliest_peak.alias("peak"))
        .selectExpr(
            "calendar_date",
            "peak.level AS peak_trips",
            "timestamp_micros(-peak.earliness) AS peak_at",
        )
        .filter("peak_trips > 0")
    )


def occupied_time(trips: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds and prorated fare per vendor and clock hour."""
    intervals = _trip_intervals(
        trips.filter("fare_amount >= 0"), "vendorid", "fare_amount"
    )
    hour_starts = sequence(
        time_bucket_start(col("start"), MICROS_PER_HOUR),
        col("finish") - 1,
        lit(MICROS_PER_HOUR),
    )
    hourly_segments = intervals.withColumn("hour", explode(hour_starts)).withColumn(
        "inside",
        expr(
            f"CAST(least(finish, hour + {MICROS_PER_HOUR}) - greatest(start, hour) AS DOUBLE)"
        ),
    )
    return hourly_segments.groupBy(
        "vendorid", timestamp_micros("hour").alias("hour_start")
    ).agg(
        count("*").alias("active_trips"),
        (F.sum("inside") / MICROS_PER_SECOND).alias("occupied_seconds"),
        expr("sum(fare_amount * (inside / (finish - start))) AS prorated_fare"),
    )
