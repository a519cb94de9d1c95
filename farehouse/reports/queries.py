"""Query entry points that run the reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.paths import (
    with_file_month_partitions,
    with_published_month_partitions,
)
from farehouse.reports import boroughs, demand, fleet, payments, revenue, routes
from farehouse.reports.incremental import update_monthly_revenue
from farehouse.sinks.warehouse import create_scratch_table
from farehouse.sources.raw import RawTables


def trips_joined_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to the raw lookup on pickup zone, returning the detail rows behind the revenue reports."""
    raw = RawTables(spark, data_dir)
    return boroughs.join_raw_zone_lookup(raw.trips, raw.zone_lookup)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fare, total distance and fare count per pickup month, newest first."""
    raw = RawTables(spark, data_dir)
    return revenue.monthly_revenue(raw.trips, raw.zone_lookup)


def monthly_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report, update it incrementally with the published months, and return it."""
    raw = RawTables(spark, data_dir)
    contributions = create_scratch_table(spark)
    report = create_scratch_table(spark)
    update_monthly_revenue(with_file_month_partitions(raw.trips), contributions, report)
    update_monthly_revenue(
        with_published_month_partitions(raw.published_trips), contributions, report
    )
    return report.read()


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fare per pickup borough, including trips with an unknown borough."""
    raw = RawTables(spark, data_dir)
    return revenue.revenue_by_borough(raw.trips, raw.zone_lookup)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, fare and distance by month, borough and payment type, with all subtotals."""
    raw = RawTables(spark, data_dir)
    return revenue.revenue_cube(raw.trips, raw.zone_lookup)


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by total fare, overall and within each borough."""
    raw = RawTables(spark, data_dir)
    return revenue.rank_zones(raw.trips, raw.zone_lookup)


def borough_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fare per borough with month-over-month and year-over-year ratios."""
    raw = RawTables(spark, data_dir)
    return revenue.monthly_borough_growth(raw.trips, raw.zone_lookup)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily fare with a seven-day moving average and a month-to-date total."""
    return revenue.daily_trend(RawTables(spark, data_dir).trips)


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mix and card tip rate per month and vendor."""
    return payments.payment_mix(RawTables(spark, data_dir).trips)


def surcharge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly collected and refunded amounts for each tax, toll and surcharge."""
    return payments.surcharge_revenue(RawTables(spark, data_dir).trips)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and total fare per pickup and dropoff borough pair."""
    raw = RawTables(spark, data_dir)
    return routes.borough_flows(raw.trips, raw.zone_lookup)


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each pickup month."""
    return routes.top_routes(RawTables(spark, data_dir).trips)


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 trip durations per route."""
    return routes.duration_percentiles(RawTables(spark, data_dir).trips)


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and travel speed per borough, weekday and hour of day."""
    raw = RawTables(spark, data_dir)
    return demand.weekly_profile(raw.trips, raw.zone_lookup)


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net vehicle inflow per zone and hour."""
    return demand.hourly_balance(RawTables(spark, data_dir).trips)


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait between a dropoff and the next pickup in the same zone."""
    return demand.pickup_wait_times(RawTables(spark, data_dir).trips)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.daily_peak_concurrency(RawTables(spark, data_dir).trips)


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied time and fare per vendor, prorated across the clock hours each trip spans."""
    return fleet.occupied_time(RawTables(spark, data_dir).trips)
