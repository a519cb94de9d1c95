"""Plan backfills by comparing the target months with those already landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    format_string,
    lit,
    posexplode,
    sort_array,
)

from farehouse.defaults import FIRST_MONTH, MONTHS_PER_RUN
from farehouse.functions.paths import (
    LANDED_TRIP_FILE,
    PUBLISHED_TRIP_FILE,
    extract_landed_month,
)
from farehouse.functions.times import month_label, parse_month, resolve_timestamp


def get_target_months(
    spark: SparkSession, first_month: str = FIRST_MONTH, run_month: str | None = None
) -> DataFrame:
    """Return every ``year_month`` from ``first_month`` through ``run_month`` (default: the current month)."""
    start = parse_month(first_month)
    end = parse_month(run_month or f"{resolve_timestamp():%Y-%m}")
    num_months = max(0, (end.year - start.year) * 12 + end.month - start.month + 1)
    months = add_months(lit(start), col("id").cast("int"))
    return spark.range(num_months, numPartitions=1).select(
        month_label(months).alias("year_month")
    )


def landed_months(listing: DataFrame) -> DataFrame:
    """Return the months with a standard trip file name in the listing's ``object_name``, in ascending order."""
    months = listing.select(extract_landed_month("object_name").alias("year_month"))
    return months.filter("year_month IS NOT NULL").distinct().orderBy("year_month")


def find_missing_months(
    listing: DataFrame,
    first_month: str = FIRST_MONTH,
    run_month: str | None = None,
    months_per_run: int = MONTHS_PER_RUN,
) -> DataFrame:
    """Return the backfill plan: each missing target month, its paths, and whether the next run includes it."""
    target_months = get_target_months(listing.sparkSession, first_month, run_month)
    missing_months = target_months.join(
        landed_months(listing), "year_month", "left_anti"
    )
    # The collected list has at most one entry per target month, regardless of the listing size.
    sorted_months = missing_months.agg(
        sort_array(collect_list("year_month")).alias("months")
    )
    return sorted_months.select(
        posexplode("months").alias("place", "year_month")
    ).select(
        "year_month",
        (col("place") + 1).alias("plan_order"),
        (col("place") < months_per_run).alias("in_next_run"),
        format_string(PUBLISHED_TRIP_FILE, "year_month").alias("source_file"),
        format_string(LANDED_TRIP_FILE, "year_month").alias("landing_path"),
    )
