"""Distinct counts, quantiles and frequent routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from farehouse.functions.hashing import null_safe_hash
from farehouse.functions.money import total
from farehouse.functions.paths import file_month
from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import aggregate_by_pickup_month
from farehouse.reports.boroughs import build_borough_lookup
from farehouse.schemas import PICKUP_TIME, ROUTE, TRIP_COLUMNS
from farehouse.sinks.table import Table
from farehouse.sinks.upsert import upsert

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}


def update_month_sketches(raw_trips: DataFrame, sketch_table: Table) -> None:
    """Upsert the row count and HLL sketches for each file month in ``raw_trips``, leaving other months unchanged."""
    route_hash = when(all_not_null(*ROUTE), xxhash64(*ROUTE))
    hashed = raw_trips.withColumns(
        {
            "file_month": file_month(),
            "trip": null_safe_hash(TRIP_COLUMNS),
            "route": route_hash,
        }
    )
    sketches = hashed.groupBy("file_month").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("trip", SKETCH_BITS).alias("trips"),
        hll_sketch_agg("route", SKETCH_BITS).alias("routes"),
    )
    upsert(sketch_table, sketches, ["file_month"])


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into row counts and approximate distinct trips and routes, per file month and for 'all'."""
    aggregations = [
        total("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
    ]
    return (
        sketches.groupBy("file_month")
        .agg(*aggregations)
        .union(sketches.agg(lit("all"), *aggregations))
    )


def estimate_fare_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate fare quantiles per pickup month and borough, using sketches merged across tasks."""
    fares = trips.filter("fare_amount IS NOT NULL").select(
        PICKUP_TIME, "pulocationid", "fare_amount"
    )
    summary = aggregate_by_pickup_month(
        build_borough_lookup(zones).attach(
            fares, "pulocationid", {"borough": "borough"}
        ),
        "borough",
        fare_count=count("*"),
        quantiles=percentile_approx(
            "fare_amount", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(FARE_QUANTILES)
    ]
    return summary.select("year_month", "borough", "fare_count", *quantiles)


def find_frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of trips with a non-null route.

    Partial aggregation shuffles only one row per route per task, so counts can be exact even for hot keys.
    """
    route_counts = (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        col("estimated_trips") * support_denominator >= col("total_trips")
    )
