"""Pickup demand and vehicle supply reports by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hour,
    to_date,
    unix_micros,
    when,
)

from farehouse.functions.predicates import is_plausible_ride
from farehouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    duration_seconds,
    hour_start,
    time_bucket_start,
    weekday_number,
)
from farehouse.functions.trip_ends import explode_trip_endpoints
from farehouse.reports.boroughs import build_borough_lookup
from farehouse.schemas import PICKUP_TIME


def weekly_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and mean speed per borough, weekday and hour. Speed uses only plausible rides."""
    is_plausible = is_plausible_ride()
    pickups = trips.filter(f"{PICKUP_TIME} IS NOT NULL").select(
        "pulocationid",
        weekday_number(PICKUP_TIME).alias("weekday_no"),
        hour(PICKUP_TIME).alias("hour_no"),
        when(is_plausible, col("trip_distance")).alias("miles"),
        when(is_plausible, duration_seconds()).alias("seconds"),
    )
    group_cols = ("borough", "weekday_no", "hour_no")
    return (
        build_borough_lookup(zones)
        .attach(pickups, "pulocationid", {"borough": "borough"})
        .groupBy(*group_cols)
        .agg(
            count("*").alias("trip_count"),
            expr("sum(miles) / (sum(seconds) / 3600) AS speed_mph"),
        )
        .withColumn(
            "borough_share",
            col("trip_count") / F.sum("trip_count").over(Window.partitionBy("borough")),
        )
        .select(*group_cols, "trip_count", "borough_share", "speed_mph")
    )


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with the net inflow and its daily running total."""
    daily_window = Window.partitionBy("location_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        explode_trip_endpoints(trips)
        .groupBy("location_id", hour_start("time").alias("hour_start"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("net_inflow", expr("dropoffs - pickups"))
        .withColumn("day_balance", F.sum("net_inflow").over(daily_window))
    )


def pickup_wait_times(
    trips: DataFrame, max_wait_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Summarize the wait from each dropoff to the next pickup per zone, ignoring waits over ``max_wait_micros``.

    This is a forward as-of join that avoids generating row pairs. Time is split into buckets of
    ``max_wait_micros``, so a dropoff matches either a pickup in its own bucket or the first pickup of the
    next one, which is copied to the end of the previous bucket. Each window partition then sorts only
    the distinct timestamps of one zone and bucket.
    """
    event_micros = unix_micros("time")
    events = explode_trip_endpoints(trips).withColumns(
        {
            "instant": event_micros,
            "block": time_bucket_start(event_micros, max_wait_micros),
            "pickup": when(col("is_pickup"), event_micros),
        }
    )
    current_bucket_row = "block, instant, IF(is_pickup, 0, 1)"
    previous_bucket_row = f"block - {max_wait_micros}, block, 0"
    stack_expr = f"stack(2, {current_bucket_row}, {previous_bucket_row}) AS (in_block, at, dropoffs)"
    bucketed_events = (
        events.selectExpr("location_id", "pickup", stack_expr)
        .filter("pickup IS NOT NULL OR dropoffs > 0")
        .groupBy("location_id", "in_block", "at")
        .agg(F.min("pickup").alias("pickup"), F.sum("dropoffs").alias("dropoffs"))
    )

    descending_window = Window.partitionBy("location_id", "in_block").orderBy(
        desc("at")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    wait_times = (
        bucketed_events.withColumn(
            "wait", F.min("pickup").over(lookahead_window) - col("at")
        )
        .filter("dropoffs > 0")
        .selectExpr(
            "location_id",
            "dropoffs",
            f"IF(wait <= {max_wait_micros}, wait / {MICROS_PER_SECOND}, NULL) AS seconds",
        )
        .withColumn("served", expr("IF(seconds IS NULL, 0, dropoffs)"))
    )
    return wait_times.groupBy("location_id").agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.sum("served").alias("served_dropoffs"),
        expr("try_divide(sum(seconds * served), sum(served)) AS mean_wait_seconds"),
        F.max("seconds").alias("max_wait_seconds"),
    )
