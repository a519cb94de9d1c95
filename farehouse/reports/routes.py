"""Route reports: origin-destination flows, top routes and trip durations."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from farehouse.functions.money import exact_sum
from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import aggregate_by_pickup_month, duration_seconds
from farehouse.operators.ranking import exact_quantiles, top_n_per_group
from farehouse.reports.boroughs import build_borough_lookup
from farehouse.schemas import ROUTE

DURATION_PERCENTILES = {
    f"p{percent}_seconds": Fraction(percent, 100) for percent in (50, 90, 99)
}


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, total fare and share of the origin's trips per origin-destination borough pair."""
    enriched_trips = build_borough_lookup(zones).attach_each(
        trips.select(*ROUTE, "fare_amount"),
        pulocationid={"pickup_borough": "borough"},
        dolocationid={"dropoff_borough": "borough"},
    )
    return (
        enriched_trips.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            count("*").alias("trip_count"),
            exact_sum("fare_amount").alias("total_fare_amount"),
        )
        .withColumn(
            "origin_share",
            expr("trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough)"),
        )
    )


def top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count per pickup month, breaking ties by ascending zone IDs."""
    trips_with_route = trips.filter(all_not_null(*ROUTE))
    route_totals = aggregate_by_pickup_month(
        trips_with_route,
        *ROUTE,
        trip_count=count("*"),
        total_fare_amount=exact_sum("fare_amount"),
    )
    ranked_routes = top_n_per_group(
        route_totals, ["year_month"], [desc("trip_count"), *ROUTE], top_n, "route_rank"
    )
    return ranked_routes.select(
        "year_month", "route_rank", *ROUTE, "trip_count", "total_fare_amount"
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per route, using only positive durations."""
    durations = (
        trips.filter(all_not_null(*ROUTE))
        .select(*ROUTE, duration_seconds().alias("seconds"))
        .filter("seconds > 0")
    )
    percentiles = exact_quantiles(durations, ROUTE, "seconds", DURATION_PERCENTILES)
    return percentiles.withColumnRenamed("value_count", "trip_count")
