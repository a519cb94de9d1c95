"""Unpivot trips into pickup and dropoff events."""

from pyspark.sql import DataFrame

from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot trips to ``(location_id, time, is_pickup)`` in one scan, dropping rows with a null zone or time."""
    pickup = f"pulocationid, {PICKUP_TIME}, true"
    dropoff = f"dolocationid, {DROPOFF_TIME}, false"
    endpoints = trips.selectExpr(
        f"stack(2, {pickup}, {dropoff}) AS (location_id, time, is_pickup)"
    )
    return endpoints.filter("location_id IS NOT NULL AND time IS NOT NULL")
