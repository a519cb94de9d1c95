"""Date and time helpers for months, time buckets, durations and load timestamps."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
)

from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME
from farehouse.session import alias_columns

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def resolve_timestamp(timestamp: datetime | None = None) -> datetime:
    """Return a timezone-aware ``timestamp``, treating naive values as UTC and defaulting to the current time."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def load_timestamp(run_time: datetime | None = None) -> Column:
    """Return the load timestamp as a literal, so it is constant across rows and task retries."""
    return lit(resolve_timestamp(run_time))


def parse_month(year_month: str) -> date:
    """Parse ``YYYY-MM`` into the first day of that month, raising ``ValueError`` on invalid input."""
    return date.fromisoformat(f"{year_month}-01")


def month_start(column: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(column, "month")


def month_label(column: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(column, "yyyy-MM")


def week_label(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week, formatted as ``YYYY-MM-DD``."""
    return trunc(column, "week").cast("string")


def weekday_number(column: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(column) + 1


def time_bucket_start(micros: Column, bucket_size: int) -> Column:
    """Floor a timestamp to the start of its time bucket. All values are in microseconds."""
    return micros - pmod(micros, lit(bucket_size))


def hour_start(column: Column | str) -> Column:
    """Truncate a timestamp to the hour using arithmetic, which is much cheaper than ``date_trunc``."""
    return timestamp_micros(time_bucket_start(unix_micros(column), MICROS_PER_HOUR))


def hour_key(column: str) -> Column:
    """Convert a timestamp column to an integer key of the form ``yyyyMMddHH``."""
    return expr(
        f"((year({column}) * 100L + month({column})) * 100 + day({column})) * 100 + hour({column})"
    )


def duration_micros() -> Column:
    """Return the trip duration in microseconds; negative if the recorded dropoff precedes the pickup."""
    return unix_micros(DROPOFF_TIME) - unix_micros(PICKUP_TIME)


def duration_seconds() -> Column:
    """Return the trip duration in fractional seconds."""
    return duration_micros() / MICROS_PER_SECOND


def aggregate_by_pickup_month(
    trips: DataFrame, *keys: str, **measures: Column
) -> DataFrame:
    """Aggregate trips by pickup ``year_month`` and ``keys``, excluding null pickup times.

    The month is formatted after aggregation, once per group rather than once per trip.
    """
    return (
        trips.filter(col(PICKUP_TIME).isNotNull())
        .groupBy(month_start(PICKUP_TIME).alias("year_month"), *keys)
        .agg(*alias_columns(measures))
        .withColumn("year_month", month_label("year_month"))
    )
