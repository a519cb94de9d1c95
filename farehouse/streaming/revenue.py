"""Streaming revenue aggregations by month, sliding window and day."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, to_date, window
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.money import cents_to_amount, exact_sum, to_cents, total
from farehouse.functions.paths import partition_label
from farehouse.functions.times import aggregate_by_pickup_month, month_label
from farehouse.reports.boroughs import build_borough_lookup
from farehouse.schemas import MONTH_PARTITIONS, PICKUP_TIME
from farehouse.session import run_concurrently
from farehouse.sinks.layout import rebalance_for_write
from farehouse.sinks.table import Table
from farehouse.sinks.upsert import upsert
from farehouse.streaming.batches import start_foreach_batch

# A trip is on time if it was picked up at most this many days before the start of its file month.
ALLOWED_LATENESS_DAYS = 7

# Maps each daily metric column to the per-trip SQL expression that is summed into it.
DAILY_SUM_EXPRESSIONS = {
    "on_time_trips": "IF(late, 0, 1)",
    "on_time_hundredths": "IF(late, 0, fare)",
    "late_trips": "IF(late, 1, 0)",
    "late_hundredths": "IF(late, fare, 0)",
}


def stream_revenue_by_month(
    trips: DataFrame, report: Table, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the monthly totals changed by each micro-batch. Late trips update their original pickup month."""
    monthly_revenue = aggregate_by_pickup_month(
        trips,
        total_fare_amount=exact_sum("fare_amount"),
        total_trip_distance=exact_sum("trip_distance"),
        count_records=count("fare_amount"),
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        upsert(report, batch_df, ["year_month"])

    return start_foreach_batch(
        monthly_revenue, write_batch, progress, interval, "update"
    )


def stream_sliding_windows(
    trips: DataFrame,
    zones: DataFrame,
    windows: Table,
    progress: str,
    interval: str | None = None,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert pickups and fare per borough and sliding window into a table partitioned by month."""
    pickups = trips.filter(f"{PICKUP_TIME} IS NOT NULL").select(
        PICKUP_TIME, "pulocationid", "fare_amount"
    )
    window_totals = (
        build_borough_lookup(zones)
        .attach(pickups, "pulocationid", {"borough": "borough"})
        .groupBy(window(PICKUP_TIME, length, slide), "borough")
        .agg(
            count("*").alias("trip_count"),
            exact_sum("fare_amount").alias("total_fare_amount"),
        )
        .select(
            col("window.start").alias("window_start"),
            "borough",
            "trip_count",
            "total_fare_amount",
        )
        .withColumn("window_month", month_label("window_start"))
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        upsert(windows, batch_df, ["window_start", "borough"], ["window_month"])

    return start_foreach_batch(window_totals, write_batch, progress, interval, "update")


def stream_closing_days(
    trips: DataFrame,
    days: Table,
    diverted: Table,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the daily totals, and append late or null-pickup-time trips to ``diverted``.

    ``trips`` is a stream with ``year`` and ``month`` columns. Lateness is measured against each trip's own
    file month, so it is independent of batch boundaries and other trips' event times.
    """
    pickup_date = to_date(PICKUP_TIME)
    cutoff = date_sub(partition_label().cast("date"), ALLOWED_LATENESS_DAYS)

    def update_daily_totals(batch_df: DataFrame, write_id: str) -> None:
        metrics = (
            batch_df.filter(pickup_date.isNotNull())
            .withColumns(
                {"late": pickup_date < cutoff, "fare": to_cents("fare_amount")}
            )
            .select(
                pickup_date.alias("pickup_date"),
                *[
                    expr(expression).alias(name)
                    for name, expression in DAILY_SUM_EXPRESSIONS.items()
                ],
                cutoff.alias("latest_cutoff"),
            )
        )
        if days.exists():
            metrics = days.read().unionByName(metrics)
        sums = [total(name).alias(name) for name in DAILY_SUM_EXPRESSIONS]
        daily_totals = metrics.groupBy("pickup_date").agg(
            *sums, F.max("latest_cutoff").alias("latest_cutoff")
        )
        days.replace(daily_totals, write_id=write_id)

    def append_diverted_trips(batch_df: DataFrame, write_id: str) -> None:
        diverted_trips = batch_df.filter(pickup_date.isNull() | (pickup_date < cutoff))
        diverted.append(
            rebalance_for_write(diverted_trips, MONTH_PARTITIONS),
            MONTH_PARTITIONS,
            write_id=write_id,
        )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        run_concurrently(
            days.spark,
            [
                partial(step, batch_df, write_id)
                for step in (update_daily_totals, append_diverted_trips)
            ],
        )

    return start_foreach_batch(trips, write_batch, progress, interval)


def compute_daily_revenue(days: DataFrame) -> DataFrame:
    """Convert the daily totals from cents to amounts. A day ``is_closed`` once it precedes the latest lateness cutoff."""
    return days.select(
        "pickup_date",
        "on_time_trips",
        cents_to_amount("on_time_hundredths").alias("on_time_fare"),
        "late_trips",
        cents_to_amount("late_hundredths").alias("late_fare"),
        (col("pickup_date") < days.agg(F.max("latest_cutoff")).scalar()).alias(
            "is_closed"
        ),
    )
