"""The zone, datetime, rate code and payment type dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    day,
    explode,
    hour,
    lit,
    month,
    quarter,
    to_date,
    year,
)

from farehouse.functions.money import total
from farehouse.functions.times import hour_key, hour_start, weekday_number
from farehouse.operators.ranking import with_row_numbers
from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME, ZONE_TEXT_COLUMNS
from farehouse.session import checkpoint

# Surrogate key of the unknown member, used for null or unmatched values.
UNKNOWN_KEY = -1

# Maps each code dimension to its source column in the trips table.
CODE_COLUMNS = {"rate_code": "ratecodeid", "payment_type": "payment_type"}


def get_current_zones(history: DataFrame) -> DataFrame:
    """Return the ID and text attributes of each current record in the silver zone history."""
    return history.filter("is_current AND location_id IS NOT NULL").select(
        "location_id", *ZONE_TEXT_COLUMNS
    )


def zone_dimension(history: DataFrame) -> DataFrame:
    """Return the current zones with a sequential surrogate key, ``zone_sk``, assigned in ID order."""
    return with_row_numbers(get_current_zones(history), ["location_id"], "zone_sk")


def build_zone_version_dimension(history: DataFrame) -> DataFrame:
    """Return all zone versions with a surrogate key, ``zone_version_sk``, assigned in start date order.

    A new ID shifts the ``zone_sk`` of all higher IDs, but version keys are stable: later deliveries only
    append new keys, so fact tables that reference them do not need to be rebuilt.
    """
    versions = history.filter("location_id IS NOT NULL").drop(
        "ingestion_date", "row_hash"
    )
    return with_row_numbers(versions, ["start_date", "location_id"], "zone_version_sk")


def datetime_dimension(trips: DataFrame) -> DataFrame:
    """Build the datetime dimension, with one row per distinct pickup or dropoff hour."""
    hours = trips.select(
        explode(array(hour_start(PICKUP_TIME), hour_start(DROPOFF_TIME))).alias(
            "hour_start"
        )
    )
    return (
        hours.filter("hour_start IS NOT NULL")
        .distinct()
        .select(
            hour_key("hour_start").alias("datetime_key"),
            "hour_start",
            to_date("hour_start").alias("calendar_date"),
            year("hour_start").alias("year_no"),
            quarter("hour_start").alias("quarter_no"),
            month("hour_start").alias("month_no"),
            day("hour_start").alias("day_no"),
            hour("hour_start").alias("hour_no"),
            weekday_number("hour_start").alias("weekday_no"),
        )
        .withColumn("is_weekend", col("weekday_no") >= 6)
    )


def count_code_usage(trips: DataFrame) -> DataFrame:
    """Count trips per code combination, checkpointing the result so that all code dimensions share one scan."""
    return checkpoint(
        trips.groupBy(*CODE_COLUMNS.values()).agg(count("*").alias("trips"))
    )


def build_code_dimension(code_counts: DataFrame, column: str) -> DataFrame:
    """Return the distinct codes with a sequential ``code_sk``, plus the unknown member for nulls."""
    counts = code_counts.select(col(column).alias("code"), "trips")
    known_codes = (
        counts.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(F.sum("trips").alias("trip_count"))
    )
    unknown_key = lit(UNKNOWN_KEY).cast("long").alias("code_sk")
    unknown_member = counts.filter("code IS NULL").agg(
        unknown_key, total("trips").alias("trip_count")
    )
    return with_row_numbers(known_codes, ["code"], "code_sk").unionByName(
        unknown_member, allowMissingColumns=True
    )
