"""Filter predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from farehouse.functions.times import duration_seconds
from farehouse.schemas import REQUIRED_TRIP_COLUMNS

# Duration and distance thresholds for a plausible trip.
PLAUSIBLE_DURATION_RANGE_SECONDS = (60, 10_800)
MAX_PLAUSIBLE_MILES = 100


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_incomplete() -> Column:
    """Return true for trips with a null in any required column."""
    return ~all_not_null(*REQUIRED_TRIP_COLUMNS)


def is_plausible_ride() -> Column:
    """Return true for trips whose duration and distance are within the plausible ranges."""
    miles = col("trip_distance")
    return (
        duration_seconds().between(*PLAUSIBLE_DURATION_RANGE_SECONDS)
        & (miles > 0)
        & (miles <= MAX_PLAUSIBLE_MILES)
    )
