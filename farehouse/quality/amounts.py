"""Checks on monetary amounts: total reconciliation, reversal netting and fare outliers by route."""

from fractions import Fraction
from functools import reduce
from operator import sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from farehouse.functions.money import cents_to_amount, to_cents, total
from farehouse.functions.paths import file_month
from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import aggregate_by_pickup_month
from farehouse.operators.lookup import Lookup
from farehouse.operators.ranking import exact_quantiles
from farehouse.schemas import CHARGES, PICKUP_TIME, ROUTE, TRIP_KEY

# Minimum interquartile range of a route's fares, in cents, so small deviations from a flat fare are not flagged.
MIN_SPREAD = 100


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Report how often and by how much totals differ from the sum of their charges, per file month and vendor."""
    charges = (coalesce(to_cents(name), lit(0)) for name in CHARGES)
    difference = reduce(sub, charges, to_cents("total_amount"))
    differences = trips.select(
        file_month().alias("file_month"), "vendorid", difference.alias("difference")
    )
    return differences.groupBy("file_month", "vendorid").agg(
        count("*").alias("row_count"),
        count("difference").alias("checked_rows"),
        expr("count_if(difference <> 0) AS mismatch_rows"),
        cents_to_amount(total("difference")).alias("net_difference"),
        cents_to_amount(total(F.abs("difference"))).alias("absolute_difference"),
    )


def net_reversals(trips: DataFrame) -> DataFrame:
    """Net reversals one-to-one against charges, and report the cancelled and remaining amounts per pickup month.

    Identical charges are interchangeable, so pairs are counted per trip key and amount without matching rows.
    """
    billed_trips = trips.filter(f"{PICKUP_TIME} IS NOT NULL AND total_amount <> 0")
    pair_counts = (
        billed_trips.groupBy(*TRIP_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            expr("count_if(total_amount > 0) AS charges"),
            expr("count_if(total_amount < 0) AS reversals"),
        )
        .withColumns(
            {"pairs": least("charges", "reversals"), "amount": to_cents("amount")}
        )
    )
    return aggregate_by_pickup_month(
        pair_counts,
        charge_count=F.sum("charges"),
        reversal_count=F.sum("reversals"),
        pair_count=F.sum("pairs"),
        open_reversals=expr("sum(reversals - pairs)"),
        cancelled_amount=cents_to_amount(expr("sum(pairs * amount)")),
        standing_amount=cents_to_amount(expr("sum((charges - pairs) * amount)")),
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    paid_trips = (
        trips.filter(all_not_null(*ROUTE))
        .filter("fare_amount > 0")
        .select("vendorid", PICKUP_TIME, *ROUTE, "trip_distance", "fare_amount")
    )
    quartiles = exact_quantiles(
        paid_trips,
        ROUTE,
        "fare_amount",
        {"q1_fare": Fraction(1, 4), "q3_fare": Fraction(3, 4)},
    )
    q1, q3 = to_cents("q1_fare"), to_cents("q3_fare")
    margin = greatest(q3 - q1, lit(MIN_SPREAD)) * iqr_multiplier
    route_key = struct(*ROUTE)
    bounds = quartiles.filter(col("value_count") >= min_trips).select(
        route_key.alias("key"),
        "q1_fare",
        "q3_fare",
        (q1 - margin).alias("lowest"),
        (q3 + margin).alias("highest"),
    )
    trips_with_bounds = Lookup(bounds, "key").attach(
        paid_trips, route_key, {name: name for name in bounds.columns[1:]}, how="inner"
    )
    fare_cents = to_cents("fare_amount")
    side = when(fare_cents > col("highest"), "high").when(
        fare_cents < col("lowest"), "low"
    )
    return (
        trips_with_bounds.withColumn("side", side)
        .filter("side IS NOT NULL")
        .drop("lowest", "highest")
    )
