"""Duplicate trip checks: row hash collisions, near-duplicates with shifted timestamps and re-sent files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr

from farehouse.functions.hashing import SEPARATOR, with_row_hash
from farehouse.functions.paths import (
    LANDED_TRIP_PATTERN,
    with_file_month_partitions,
    file_month,
)
from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import MICROS_PER_SECOND
from farehouse.operators.gathering import apply_per_key
from farehouse.operators.lookup import Lookup
from farehouse.operators.ranking import with_row_numbers
from farehouse.operators.spells import sessionize
from farehouse.schemas import (
    MONTH_PARTITIONS,
    PICKUP_TIME,
    ROUTE,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_SORT_COLUMNS,
)

# Columns on which a re-sent trip matches the original when only its timestamps have shifted.
NEAR_DUPLICATE_KEY = ("vendorid", *ROUTE, "trip_distance", "total_amount")


def find_hash_collisions(landed_trips: DataFrame) -> DataFrame:
    """Return row hashes that distinct trips share because the hash skips nulls.

    Trips have only one string column, so the hash input and null positions uniquely identify a trip. Variants
    of a hash are therefore counted by null bitmask, which avoids shuffling full rows. A trip without nulls has
    more values than any trip with nulls, so it is skipped unless some string value could be mistaken for the separator.
    """
    has_embedded_separator = landed_trips.agg(
        bool_or(col("store_and_fwd_flag").contains(SEPARATOR[0]))
    ).scalar()
    candidates = landed_trips.filter(
        ~all_not_null(*TRIP_COLUMNS) | has_embedded_separator
    )
    null_mask_sql = " + ".join(
        f"IF({name} IS NULL, {1 << index}, 0)"
        for index, name in enumerate(TRIP_COLUMNS)
    )
    return (
        with_row_hash(with_file_month_partitions(candidates))
        .groupBy("row_hash", *MONTH_PARTITIONS)
        .agg(
            count_distinct(expr(null_mask_sql)).alias("variant_count"),
            count("*").alias("row_count"),
        )
        .filter("variant_count > 1")
    )


def find_near_duplicates(trips: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Return clusters of trips that match on ``NEAR_DUPLICATE_KEY`` with close but not all identical pickup times."""
    complete_trips = trips.filter(all_not_null(*NEAR_DUPLICATE_KEY, PICKUP_TIME))
    clusters = sessionize(
        complete_trips,
        NEAR_DUPLICATE_KEY,
        PICKUP_TIME,
        max_gap_seconds * MICROS_PER_SECOND,
    )
    return clusters.filter("first_time < last_time").toDF(
        *NEAR_DUPLICATE_KEY, "first_pickup", "last_pickup", "row_count"
    )


def compute_file_overlap(landed_trips: DataFrame) -> DataFrame:
    """Return the new trip count and share of duplicate rows per landed file. A re-sent file has no new trips.

    Files are ordered by month, with the one matching the standard naming pattern first in each month. They are
    numbered in that order, because ``min`` over a string would force a sort-based aggregation of all trips.
    """
    file_order = [
        file_month(),
        ~col("file_path").rlike(LANDED_TRIP_PATTERN),
        "file_path",
    ]
    files = with_row_numbers(
        landed_trips.groupBy("file_path").agg(count("*").alias("row_count")),
        file_order,
        "file_no",
    )
    trips_with_file_no = Lookup(files, "file_path").attach(
        landed_trips, "file_path", {"file_no": "file_no"}
    )
    first_file_per_trip = apply_per_key(
        trips_with_file_no,
        TRIP_KEY,
        lambda df: df.groupBy(*TRIP_SORT_COLUMNS).agg(
            F.min("file_no").alias("file_no")
        ),
    )
    new_trip_counts = first_file_per_trip.groupBy("file_no").agg(
        count("*").alias("new_trips")
    )
    counts = (
        files.join(new_trip_counts, "file_no", "left")
        .drop("file_no")
        .fillna({"new_trips": 0})
    )
    return counts.withColumn(
        "repeated_share", (col("row_count") - col("new_trips")) / col("row_count")
    )
