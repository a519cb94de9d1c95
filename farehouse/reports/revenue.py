"""Revenue by month, day, borough and zone.

Trips are pre-aggregated by zone before the lookup join, which reduces each hot key to a few rows and
avoids shuffling trip-level data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    grouping_id,
    least,
    lit,
    month,
    sequence,
    to_date,
    try_divide,
    year,
)

from farehouse.defaults import FIRST_DAY
from farehouse.functions.money import cents_to_amount, format_cents, sum_cents, total
from farehouse.functions.paths import last_delivered_day
from farehouse.functions.text import MISSING_VALUE_TOKENS, null_if_token
from farehouse.functions.times import (
    aggregate_by_pickup_month,
    month_label,
    month_start,
)
from farehouse.operators.ranking import with_running_totals
from farehouse.reports.boroughs import with_pickup_borough
from farehouse.schemas import PICKUP_TIME

MEAN_DAYS = 7


def revenue_sums() -> dict[str, Column]:
    """Return the monthly report's additive aggregates: fare and distance in hundredths, and non-null fare count."""
    return {
        "fare": sum_cents("fare_amount"),
        "distance": sum_cents("trip_distance"),
        "fares": count("fare_amount"),
    }


def monthly_report(partial_sums: DataFrame) -> DataFrame:
    """Roll up partial ``revenue_sums`` aggregates by ``year_month``, newest month first."""
    report = partial_sums.groupBy("year_month").agg(
        cents_to_amount(F.sum("fare")).alias("total_fare_amount"),
        cents_to_amount(F.sum("distance")).alias("total_trip_distance"),
        F.sum("fares").alias("count_records"),
    )
    return report.orderBy(desc("year_month"))


def monthly_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute total fare, total distance and fare count per pickup month.

    Follows left join semantics: a trip counts once per lookup row matching its pickup zone, or once if unmatched.
    """
    aggregations = revenue_sums()
    match_counts = zones.groupBy(col("locationid").alias("pulocationid")).agg(
        count("*").alias("matches")
    )
    zone_totals = aggregate_by_pickup_month(trips, "pulocationid", **aggregations).join(
        match_counts, "pulocationid", "left"
    )
    return monthly_report(
        zone_totals.withColumns(
            {name: expr(f"{name} * coalesce(matches, 1)") for name in aggregations}
        )
    )


def _fare_per_zone(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pulocationid").agg(sum_cents("fare_amount").alias("fare"))


def revenue_by_borough(
    trips: DataFrame,
    zones: DataFrame,
    null_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Sum fares by unnormalized pickup borough name. Unknown zones and ``null_tokens`` are grouped under null."""
    boroughs = zones.select(
        "locationid", null_if_token("borough", null_tokens).alias("borough")
    )
    total_fare_cents = F.sum("fare")
    return (
        _fare_per_zone(trips)
        .join(boroughs, col("pulocationid") == col("locationid"), "left")
        .groupBy("borough")
        .agg(
            cents_to_amount(total_fare_cents).alias("total_fare_amount"),
            format_cents(total_fare_cents).alias("total_fare_text"),
        )
    )


def revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a revenue cube over month, borough and payment type. ``rolled_up`` is the grouping ID bitmask."""
    zone_totals = trips.groupBy(
        month_start(PICKUP_TIME).alias("year_month"), "pulocationid", "payment_type"
    ).agg(
        count("*").alias("trips"),
        sum_cents("fare_amount").alias("fare"),
        sum_cents("trip_distance").alias("distance"),
    )
    dimensions = ("year_month", "borough", "payment_type")
    cube = (
        with_pickup_borough(zone_totals, zones)
        .withColumn("year_month", month_label("year_month"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trip_count"),
            cents_to_amount(F.sum("fare")).alias("total_fare_amount"),
            cents_to_amount(F.sum("distance")).alias("total_trip_distance"),
            count_distinct("pulocationid").alias("zone_count"),
        )
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "trip_count",
        "total_fare_amount",
        "total_trip_distance",
        "zone_count",
    )


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank pickup zones by fare, overall and within each borough, with the cumulative share of total fare."""
    zone_totals = _fare_per_zone(trips.filter("pulocationid IS NOT NULL"))
    order_by = [desc("fare"), "pulocationid"]
    enriched_totals = with_pickup_borough(zone_totals, zones).withColumn(
        "zones", lit(1)
    )
    ranked_zones = with_running_totals(
        enriched_totals, ["borough"], order_by, ["zones"]
    )
    ranked_zones = ranked_zones.withColumnRenamed("running_zones", "borough_rank").drop(
        "group_zones"
    )
    return with_running_totals(ranked_zones, [], order_by, ["zones", "fare"]).select(
        "pulocationid",
        "borough",
        cents_to_amount("fare").alias("total_fare_amount"),
        col("running_zones").alias("overall_rank"),
        "borough_rank",
        try_divide(col("running_fare").cast("double"), "group_fare").alias(
            "cumulative_share"
        ),
    )


def monthly_borough_growth(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute fare per borough and calendar month, with month-over-month and year-over-year ratios."""
    zone_totals = aggregate_by_pickup_month(
        trips, "pulocationid", fare=sum_cents("fare_amount")
    )
    monthly_totals = (
        with_pickup_borough(zone_totals, zones)
        .groupBy("borough", "year_month")
        .agg(F.sum("fare").alias("fare"))
    )
    month_date = col("year_month").cast("date")
    month_window = Window.partitionBy("borough").orderBy(
        year(month_date) * 12 + month(month_date)
    )

    def growth_ratio(lag_months: int) -> Column:
        prior_fare = F.sum("fare").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide(col("fare").cast("double"), prior_fare)

    return monthly_totals.select(
        "borough",
        "year_month",
        cents_to_amount("fare").alias("total_fare_amount"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def daily_trend(trips: DataFrame, start_date: date = FIRST_DAY) -> DataFrame:
    """Compute daily fare with a seven-day moving average and a month-to-date total.

    Covers ``start_date`` through the latest file month. Each daily total is exploded to the dates whose
    moving average includes it, which avoids an unpartitioned window over the whole date range.
    """
    start = lit(start_date)
    period_end = last_delivered_day(trips).filter(col("last_day") >= start)
    date_spine = period_end.select(
        explode(sequence(start, "last_day")).alias("pickup_date")
    )
    exploded_totals = (
        trips.filter(col(PICKUP_TIME) >= start)
        .groupBy(to_date(PICKUP_TIME).alias("day"))
        .agg(count("*").alias("trips"), sum_cents("fare_amount").alias("fare"))
        .withColumn("age", explode(lit(list(range(MEAN_DAYS)))))
        .withColumn("pickup_date", date_add("day", "age"))
    )
    daily_totals = (
        date_spine.join(exploded_totals, "pickup_date", "left")
        .groupBy("pickup_date")
        .agg(
            total(expr("IF(age = 0, trips, 0)")).alias("trip_count"),
            total(expr("IF(age = 0, fare, 0)")).alias("own_fare"),
            total("fare").alias("recent_fare"),
        )
    )
    days_in_window = least(datediff("pickup_date", start) + 1, lit(MEAN_DAYS))
    month_to_date_window = Window.partitionBy(month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    return daily_totals.select(
        "pickup_date",
        "trip_count",
        cents_to_amount("own_fare").alias("total_fare_amount"),
        (cents_to_amount("recent_fare") / days_in_window).alias("mean_fare_7d"),
        cents_to_amount(F.sum("own_fare").over(month_to_date_window)).alias(
            "month_to_date_fare"
        ),
    )
