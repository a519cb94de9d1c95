"""Checks on time: trips filed under another month, months with holes, silent vendors and sudden surges."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    day,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    to_date,
    unix_date,
    weekday,
    when,
)

from farehouse.defaults import FIRST_DAY
from farehouse.functions.money import exact_sum, total
from farehouse.functions.paths import (
    file_month,
    last_delivered_day,
    extract_published_month,
)
from farehouse.functions.predicates import all_not_null, is_incomplete
from farehouse.functions.times import month_label, month_start
from farehouse.schemas import PICKUP_TIME


def compare_file_and_pickup_months(trips: DataFrame) -> DataFrame:
    """Trips and fare per file month and pickup month, and how many months late the file is."""
    pairs = trips.groupBy(
        file_month().alias("file_month"), month_start(PICKUP_TIME).alias("picked_up")
    ).agg(
        count("*").alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare_amount"),
    )
    return pairs.select(
        "file_month",
        month_label("picked_up").alias("pickup_month"),
        expr(
            "CAST(months_between(CAST(file_month AS DATE), picked_up) AS INT) AS months_late"
        ),
        "trip_count",
        expr(
            "trip_count / sum(trip_count) OVER (PARTITION BY file_month) AS file_share"
        ),
        "total_fare_amount",
    )


def check_month_completeness(published: DataFrame, landed: DataFrame) -> DataFrame:
    """How whole each month on offer looks, before it is landed or replaces a landed one.

    A file that was cut short has ``missing_days`` without a pickup, a mislabelled one has many ``stray_rows``
    picked up in another month or never, and a re-issue can be set against its ``landed_rows``.
    """
    month = col("file_month")
    pickup_date = col("pickup_date")
    in_month = month_label(pickup_date).eqNullSafe(month)
    offered = (
        published.groupBy("file_name", to_date(PICKUP_TIME).alias("pickup_date"))
        .agg(count("*").alias("trips"), count_if(is_incomplete()).alias("incomplete"))
        .withColumn("file_month", extract_published_month())
        .groupBy("file_month")
        .agg(
            F.sum("trips").alias("row_count"),
            F.sum("incomplete").alias("incomplete_rows"),
            total(when(~in_month, col("trips"))).alias("stray_rows"),
            (day(last_day(month.try_cast("date"))) - count_if(in_month)).alias(
                "missing_days"
            ),
        )
    )
    stored = landed.groupBy(file_month().alias("file_month")).agg(
        count("*").alias("landed_rows")
    )
    return (
        offered.filter(month.isNotNull())
        .join(stored, "file_month", "left")
        .fillna(0, "landed_rows")
    )


def find_vendor_gaps(trips: DataFrame, first_day: date = FIRST_DAY) -> DataFrame:
    """Each vendor's runs of days without a pickup, from ``first_day`` to the end of the latest file month.

    A gap is what lies between two active days, so no calendar is built. Every vendor counts as active
    on the eve of the period and on the day after it.
    """
    eve = lit(first_day - timedelta(days=1))
    active = (
        trips.filter("vendorid IS NOT NULL")
        .select("vendorid", greatest(to_date(PICKUP_TIME), eve).alias("day"))
        .distinct()
        .withColumn("day", explode(array("day", eve)))
        .withColumn("last_day", last_delivered_day(trips).scalar())
    )
    next_active = lead("day").over(Window.partitionBy("vendorid").orderBy("day"))
    gaps = active.select(
        "vendorid",
        date_add("day", 1).alias("gap_start"),
        least(date_sub(next_active, 1), "last_day").alias("gap_end"),
    )
    return gaps.withColumn("gap_days", datediff("gap_end", "gap_start") + 1).filter(
        "gap_days > 0"
    )


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """The ``trip_count`` of each pickup zone on each ``pickup_date`` on which it has any."""
    return (
        trips.filter(all_not_null("pulocationid", PICKUP_TIME))
        .groupBy("pulocationid", to_date(PICKUP_TIME).alias("pickup_date"))
        .agg(count("*").alias("trip_count"))
    )


def find_demand_spikes(
    trips: DataFrame, weeks: int = 4, min_trips: int = 5, factor: float = 2.0
) -> DataFrame:
    """Days on which a zone had over ``factor`` times its mean pickups of that weekday in recent weeks."""
    same_weekday = Window.partitionBy("pulocationid", weekday("pickup_date")).orderBy(
        unix_date("pickup_date")
    )
    baseline = (
        F.sum("trip_count").over(same_weekday.rangeBetween(-7 * weeks, -7)) / weeks
    )
    return (
        count_daily_pickups(trips)
        .withColumn("baseline", baseline)
        .filter(
            (col("trip_count") >= min_trips)
            & (col("trip_count") > col("baseline") * factor)
        )
        .withColumn("spike_ratio", col("trip_count") / col("baseline"))
    )
