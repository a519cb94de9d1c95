"""Default dates for the predefined queries, fixed so that results are reproducible.

Every job takes these as arguments; scheduled runs pass their own values or use the current time.
"""

from datetime import date, datetime, timezone

# The first month that the warehouse is meant to cover.
FIRST_MONTH = "2025-06"
FIRST_DAY = date(2025, 6, 1)

# Retention cutoff: trips picked up before this time have expired.
KEEP_TRIPS_FROM = datetime(2025, 6, 1, tzinfo=timezone.utc)

# Delivery timestamp assigned to the initial zone lookup.
FIRST_DELIVERY_TIME = datetime(2025, 6, 1, tzinfo=timezone.utc)

# Load timestamps of the current and previous runs.
RUN_TIME = datetime(2026, 12, 15, tzinfo=timezone.utc)
PREVIOUS_RUN_TIME = datetime(2026, 12, 1, tzinfo=timezone.utc)
RUN_MONTH = f"{RUN_TIME:%Y-%m}"

# Maximum number of missing months to backfill per ingestion run.
MONTHS_PER_RUN = 6

# Exclusive cutoff for model training data, and the start date of the demand forecast.
TRAIN_BEFORE = datetime(2026, 4, 1, tzinfo=timezone.utc)
FIRST_FORECAST_DAY = date(2026, 5, 4)
