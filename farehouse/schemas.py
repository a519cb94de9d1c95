"""Schema definitions and column groups shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a published trip file, in file order. Row hashes depend on this order.
TRIP_TYPES = {
    "vendorid": IntegerType(),
    "tpep_pickup_datetime": TimestampType(),
    "tpep_dropoff_datetime": TimestampType(),
    "passenger_count": LongType(),
    "trip_distance": DoubleType(),
    "ratecodeid": LongType(),
    "store_and_fwd_flag": StringType(),
    "pulocationid": LongType(),
    "dolocationid": LongType(),
    "payment_type": LongType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
    "cbd_congestion_fee": DoubleType(),
}

# The columns of the zone lookup, in file order.
ZONE_TYPES = {
    "locationid": LongType(),
    "borough": StringType(),
    "zone": StringType(),
    "service_zone": StringType(),
}


def build_schema(**column_types) -> StructType:
    """Build a schema of nullable columns. NOT NULL is enforced by the quality checks, as file readers ignore it."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRIP_SCHEMA = build_schema(**TRIP_TYPES)
ZONE_SCHEMA = build_schema(**ZONE_TYPES)
ZONE_DELIVERY_SCHEMA = build_schema(**ZONE_TYPES, delivered_at=TimestampType())

TRIP_COLUMNS = tuple(TRIP_TYPES)
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")
ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")

# Sort by pickup time, with the remaining columns as tiebreakers for a deterministic order.
TRIP_SORT_COLUMNS = (
    PICKUP_TIME,
    *(name for name in TRIP_COLUMNS if name != PICKUP_TIME),
)

# Trip tables are partitioned by the month of each row's source file.
MONTH_PARTITIONS = ("year", "month")

# Trips have no ID, so this natural key matches a correction or reversal to its original trip.
TRIP_KEY = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE)

REQUIRED_TRIP_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
REQUIRED_ZONE_COLUMNS = ("locationid",)

# Taxes, tolls and surcharges. Together with the fare and tip, these should sum to total_amount.
SURCHARGES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
CHARGES = ("fare_amount", "tip_amount", *SURCHARGES)

# Values of payment_type.
APP_PAYMENT = 0
CARD_PAYMENT = 1
CASH_PAYMENT = 2
