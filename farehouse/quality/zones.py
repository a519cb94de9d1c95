"""Zone ID checks: duplicates in the lookup, IDs missing from it and late-arriving zones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull

from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.functions.money import exact_sum
from farehouse.functions.times import load_timestamp
from farehouse.functions.trip_ends import explode_trip_endpoints
from farehouse.operators.lookup import Lookup
from farehouse.schemas import ZONE_TEXT_COLUMNS
from farehouse.silver.zones import clean_zones


def find_duplicate_zone_ids(
    deliveries: DataFrame, first_delivery_time: datetime = FIRST_DELIVERY_TIME
) -> DataFrame:
    """Return zone IDs duplicated within a delivery, flagging those whose cleaned text columns conflict."""
    cleaned_zones = clean_zones(deliveries).withColumn(
        "delivered_at", coalesce("delivered_at", load_timestamp(first_delivery_time))
    )
    variants = cleaned_zones.groupBy(
        "delivered_at", col("location_id").alias("locationid"), *ZONE_TEXT_COLUMNS
    ).count()
    return (
        variants.groupBy("delivered_at", "locationid")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter("locationid IS NOT NULL AND row_count > 1")
        .withColumn("is_conflict", col("variant_count") > 1)
    )


def trips_without_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips whose pickup zone is null or not in the lookup."""
    return Lookup(zones.select("locationid").distinct(), "locationid").unmatched(
        trips, "pulocationid"
    )


def find_unmatched_pickup_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup zone IDs missing from the lookup, including null, with their trip count and total fare."""
    pickup_totals = trips.groupBy("pulocationid").agg(
        count("*").alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare_amount"),
    )
    return pickup_totals.join(
        zones, col("pulocationid") == col("locationid"), "left_anti"
    )


def find_late_arriving_zones(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return zones referenced by trips that were either delivered after their first use or never delivered."""
    first_deliveries = deliveries.groupBy("locationid").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        bool_or(isnull("delivered_at")).alias("always_known"),
    )
    endpoints = Lookup(first_deliveries, "locationid").attach(
        explode_trip_endpoints(trips),
        "location_id",
        {"first_delivered_at": "first_delivered_at", "always_known": "always_known"},
    )
    early_references = endpoints.filter(
        "always_known IS NULL OR (NOT always_known AND time < first_delivered_at)"
    )
    return (
        early_references.groupBy("location_id", "first_delivered_at")
        .agg(F.min("time").alias("first_used_at"), count("*").alias("early_uses"))
        .selectExpr(
            "location_id",
            "IF(first_delivered_at IS NULL, 'never_delivered', 'late') AS status",
            "first_used_at",
            "first_delivered_at",
            "early_uses",
        )
    )
