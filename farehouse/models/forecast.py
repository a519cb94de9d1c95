"""Forecast daily pickups per zone.

Days are offsets from the first forecast day, so historical days are negative. ``weekday`` is the
offset modulo 7.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from farehouse.functions.money import total
from farehouse.operators.lookup import Lookup
from farehouse.quality.coverage import count_daily_pickups
from farehouse.schemas import PICKUP_TIME
from farehouse.session import checkpoint, create_small_df

BASELINE_WEEKS = 4
HALF_LIFE_DAYS = 56

# A day is normal if total pickups across all zones fall between these multiples of the recent median.
NORMAL_DAY_RANGE = (0.6, 1.5)

# Shrinkage prior: at about this many pickups on a weekday, a zone's own seasonality gets half the weight.
SEASONALITY_PRIOR = 100


def forecast_pickups(trips: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily pickups per recently active zone for ``days`` days from ``first_day``.

    The forecast is the zone's recency-weighted level over all history times a weekday factor, which is shrunk
    towards the global factor for low-volume zones. Days with missing data or abnormal total volume are excluded,
    and each zone's highest daily counts are capped, so outages and spikes do not skew the forecast.
    ``baseline_trips``, for comparison, is the mean for that weekday over the last four weeks.
    """
    is_before_end = col(PICKUP_TIME) < lit(first_day + timedelta(days))
    day_offset = datediff("pickup_date", lit(first_day)).alias("day")
    daily_counts = checkpoint(
        count_daily_pickups(trips.filter(is_before_end)).select(
            "pulocationid", day_offset, "trip_count"
        )
    )

    # Only one total per historical day is collected to the driver.
    daily_totals = dict(
        daily_counts.filter("day < 0").groupBy("day").agg(F.sum("trip_count")).collect()
    )
    weights = _compute_day_weights(daily_totals)
    exposure = _sum_by_weekday(weights)
    seasonality = _compute_weekly_seasonality(
        _sum_by_weekday(
            {day: weight * daily_totals[day] for day, weight in weights.items()}
        ),
        exposure,
    )

    weekday_stats = _aggregate_by_zone_weekday(daily_counts.filter("day < 0"), weights)
    levels = (
        weekday_stats.groupBy("pulocationid")
        .agg(
            (F.sum("seen") / (sum(exposure) or 1.0)).alias("level"),
            F.sum("recent").alias("recent_trips"),
        )
        .filter("recent_trips > 0")
    )
    horizon = (
        levels.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("weekday", col("day") % 7)
        .join(weekday_stats, ["pulocationid", "weekday"], "left")
        .join(daily_counts.filter("day >= 0"), ["pulocationid", "day"], "left")
        .fillna(0, ["seen", "recent", "trip_count"])
    )
    expected_trips = col("level") * _literal_array_element(seasonality, col("weekday"))
    zone_factor = (col("seen") + SEASONALITY_PRIOR) / (
        expected_trips * _literal_array_element(exposure, col("weekday"))
        + SEASONALITY_PRIOR
    )
    return horizon.select(
        "pulocationid",
        date_add(lit(first_day), "day").alias("forecast_date"),
        col("trip_count").alias("actual_trips"),
        (col("recent") / BASELINE_WEEKS).alias("baseline_trips"),
        F.round(expected_trips * zone_factor, 6).alias("forecast_trips"),
    )


def _aggregate_by_zone_weekday(
    history: DataFrame, weights: Mapping[int, float]
) -> DataFrame:
    """Sum pickups per zone and weekday: weighted over normal days (``seen``), raw over recent weeks (``recent``)."""
    weight_lookup = Lookup(
        create_small_df(
            history.sparkSession, weights.items(), "day int, weight double"
        ),
        "day",
    )
    zone_window = Window.partitionBy("pulocationid")
    # Cap daily counts at 1.5x the zone's weighted 90th percentile, plus a small margin for low-volume zones.
    is_at_most_p90 = col("as_busy") > sum(weights.values()) / 10
    p90 = F.max(when(is_at_most_p90, col("trip_count"))).over(zone_window)
    return (
        weight_lookup.attach(history, "day", {"weight": "weight"})
        .fillna({"weight": 0.0})
        .withColumn(
            "as_busy", F.sum("weight").over(zone_window.orderBy(desc("trip_count")))
        )
        .withColumn("ceiling", 1.5 * coalesce(p90, lit(0)) + 3)
        .groupBy("pulocationid", pmod("day", lit(7)).alias("weekday"))
        .agg(
            F.sum(col("weight") * least("trip_count", "ceiling")).alias("seen"),
            total(when(col("day") >= -7 * BASELINE_WEEKS, col("trip_count"))).alias(
                "recent"
            ),
        )
    )


def _compute_day_weights(daily_totals: Mapping[int, int]) -> dict[int, float]:
    """Return exponential decay weights by day, excluding outliers from the median of the latest days with pickups."""
    if not daily_totals:
        return {}
    days = sorted(daily_totals)
    recent_median = median(daily_totals[day] for day in days[-7 * BASELINE_WEEKS :])
    noise_margin = 3 * recent_median**0.5
    lower = max(NORMAL_DAY_RANGE[0] * recent_median - noise_margin, recent_median / 4)
    upper = NORMAL_DAY_RANGE[1] * recent_median + noise_margin
    return {
        day: 2 ** (day / HALF_LIFE_DAYS)
        for day in days
        if lower <= daily_totals[day] <= upper
    }


def _sum_by_weekday(values: Mapping[int, float]) -> list[float]:
    return [
        sum(value for day, value in values.items() if day % 7 == weekday)
        for weekday in range(7)
    ]


def _compute_weekly_seasonality(
    weighted_pickups: Sequence[float], exposure: Sequence[float]
) -> list[float]:
    """Return the global seasonal factor for each weekday, relative to an average day."""
    level = sum(weighted_pickups) / (sum(exposure) or 1.0)
    return [
        (pickups + SEASONALITY_PRIOR) / (level * weight + SEASONALITY_PRIOR)
        for pickups, weight in zip(weighted_pickups, exposure)
    ]


def _literal_array_element(values: Sequence[float], index: Column) -> Column:
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")[index]
