"""Estimate each rate code's tariff from its trips using least-squares regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr, sqrt, var_pop

from farehouse.functions.predicates import is_plausible_ride
from farehouse.functions.times import MICROS_PER_MINUTE, duration_micros
from farehouse.operators.lookup import Lookup

MAX_FARE = 500

# Coefficients and RMSE values this close to zero are rounding noise and are reported as zero.
EPSILON = 1e-6

# Miles and minutes are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12

PRICES = ("base_fare", "per_mile", "per_minute")


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return the base fare, per-mile rate, per-minute rate and RMSE for each rate code with a unique best fit.

    The first pass computes central moments for all rate codes and solves the 2x2 normal equations as
    column expressions. A second pass computes the RMSE, because deriving it from the moments would
    suffer from catastrophic cancellation.
    """
    valid_trips = (
        trips.filter(is_plausible_ride())
        .filter(
            f"ratecodeid IS NOT NULL AND fare_amount > 0 AND fare_amount <= {MAX_FARE}"
        )
        .select(
            "ratecodeid",
            "fare_amount",
            "trip_distance",
            duration_micros() / MICROS_PER_MINUTE,
        )
        .toDF("ratecodeid", "fare", "miles", "minutes")
    )
    moments = valid_trips.groupBy("ratecodeid").agg(
        count("*").alias("trip_count"),
        *[avg(name).alias(name) for name in ("fare", "miles", "minutes")],
        *[var_pop(name).alias(f"{name}_spread") for name in ("miles", "minutes")],
        *[
            covar_pop(name, "fare").alias(f"{name}_fare")
            for name in ("miles", "minutes")
        ],
        covar_pop("miles", "minutes").alias("joint"),
        expr("min(miles) < max(miles) AND min(minutes) < max(minutes) AS both_vary"),
    )
    tariffs = (
        moments.withColumn(
            "determinant", expr("miles_spread * minutes_spread - joint * joint")
        )
        .filter(
            f"trip_count >= {min_trips} AND both_vary AND determinant > {COLLINEARITY_TOLERANCE} * miles_spread * minutes_spread"
        )
        .withColumn(
            "per_mile",
            expr("(miles_fare * minutes_spread - minutes_fare * joint) / determinant"),
        )
        .withColumn(
            "per_minute",
            expr("(minutes_fare * miles_spread - miles_fare * joint) / determinant"),
        )
        .withColumn("base_fare", expr("fare - per_mile * miles - per_minute * minutes"))
        .select("ratecodeid", *PRICES)
    )
    with_tariffs = Lookup(tariffs, "ratecodeid").attach(
        valid_trips, "ratecodeid", {name: name for name in PRICES}, how="inner"
    )
    residual = expr("fare - base_fare - per_mile * miles - per_minute * minutes")
    fits = with_tariffs.groupBy("ratecodeid", *PRICES).agg(
        count("*").alias("trip_count"), sqrt(avg(residual * residual)).alias("rmse")
    )
    output_exprs = [
        f"IF(abs({name}) <= {EPSILON}, 0D, {name}) AS {name}"
        for name in (*PRICES, "rmse")
    ]
    return fits.selectExpr("ratecodeid", "trip_count", *output_exprs)
