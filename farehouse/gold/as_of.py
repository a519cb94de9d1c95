"""Point-in-time joins between trips and the borough history of their zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, row_number

from farehouse.functions.money import exact_sum
from farehouse.functions.predicates import all_not_null
from farehouse.functions.text import normalize_name
from farehouse.functions.times import month_label
from farehouse.operators.history import build_versions
from farehouse.operators.lookup import Condition, Lookup
from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME, TRIP_KEY


def build_borough_periods(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each zone's borough. A null start or end date is unbounded.

    The undated initial delivery is valid until the zone's first dated delivery. A new period starts
    only when the borough changes, which limits the number of rows each trip is compared with.
    """
    snapshots = (
        deliveries.filter("locationid IS NOT NULL")
        .groupBy("locationid", col("delivered_at").alias("start_date"))
        .agg(F.max(normalize_name("borough")).alias("borough"))
    )
    return build_versions(snapshots, "locationid", content="borough")


def _valid_at(column: str) -> Condition:
    """Return a join condition that matches the period valid at the trip timestamp in ``column``."""
    event_time = col(column)
    return lambda period: (
        event_time.isNotNull()
        & (period("start_date").isNull() | (period("start_date") <= event_time))
        & (period("end_date").isNull() | (event_time < period("end_date")))
    )


def trips_with_boroughs_as_of(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per trip, with its pickup and dropoff boroughs as of their respective timestamps."""
    periods = Lookup(build_borough_periods(deliveries), "locationid")
    enriched = trips.select(*TRIP_KEY, "fare_amount")
    enriched = periods.attach(
        enriched, "pulocationid", {"pickup_borough": "borough"}, _valid_at(PICKUP_TIME)
    )
    return periods.attach(
        enriched,
        "dolocationid",
        {"dropoff_borough": "borough"},
        _valid_at(DROPOFF_TIME),
        before_joins=trips,
    )


def _get_outdated_periods(deliveries: DataFrame) -> DataFrame:
    """Return the periods in which a zone's historical ``borough_then`` differs from its current ``borough_now``."""
    zone_window = Window.partitionBy("locationid").orderBy("start_date")
    unbounded_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = build_borough_periods(deliveries).withColumns(
        {
            "borough_now": last("borough").over(unbounded_window),
            "came_late": (row_number().over(zone_window) == 1)
            & col("start_date").isNotNull(),
        }
    )
    # Late-arriving zones get an extra period with a null borough before their first delivery.
    padded_periods = periods.selectExpr(
        "locationid",
        "borough_now",
        """inline(slice(array(
               named_struct('borough_then', borough, 'start_date', start_date, 'end_date', end_date),
               named_struct('borough_then', NULL, 'start_date', NULL, 'end_date', start_date)
           ), 1, IF(came_late, 2, 1)))""",
    )
    return padded_periods.filter("borough_then IS DISTINCT FROM borough_now")


def restated_revenue(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return monthly counts and fare totals for trips whose historical and current pickup boroughs differ."""
    outdated_periods = Lookup(_get_outdated_periods(deliveries), "locationid")
    pickups = trips.filter(all_not_null(PICKUP_TIME, "pulocationid")).select(
        PICKUP_TIME, "pulocationid", "fare_amount"
    )
    borough_columns = {"borough_then": "borough_then", "borough_now": "borough_now"}
    restated = outdated_periods.attach(
        pickups, "pulocationid", borough_columns, _valid_at(PICKUP_TIME), how="inner"
    )
    return restated.groupBy(
        month_label(PICKUP_TIME).alias("year_month"), *borough_columns
    ).agg(
        count("*").alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare_amount"),
    )
