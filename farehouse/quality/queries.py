"""Entry points that run quality checks on a directory of raw tables. Violations are reported, never raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.operators.history import find_history_violations
from farehouse.quality import amounts, columns, coverage, repeats, zones
from farehouse.schemas import REQUIRED_TRIP_COLUMNS, REQUIRED_ZONE_COLUMNS
from farehouse.silver.zones import build_initial_versions, zone_history
from farehouse.sources.raw import RawTables


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required trip and zone columns."""
    raw = RawTables(spark, data_dir)
    trip_null_counts = columns.count_required_nulls(
        raw.trips, "trips", REQUIRED_TRIP_COLUMNS
    )
    return trip_null_counts.union(
        columns.count_required_nulls(
            raw.zone_lookup, "zone_lookup", REQUIRED_ZONE_COLUMNS
        )
    )


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, distinct count, min and max of every trip column per file month."""
    return columns.profile_columns(RawTables(spark, data_dir).trips)


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in fares, distances and tips between successive file months."""
    return columns.compute_value_drift(RawTables(spark, data_dir).trips)


def zone_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone IDs that are duplicated within a delivery."""
    return zones.find_duplicate_zone_ids(RawTables(spark, data_dir).zone_deliveries)


def zone_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 violations in the row-for-row initial load and the merged zone history."""
    raw = RawTables(spark, data_dir)
    histories = {
        "first_load": build_initial_versions(raw.zone_lookup, FIRST_DELIVERY_TIME),
        "merged": zone_history(raw.zone_deliveries),
    }
    first_load_violations, merged_violations = (
        find_history_violations(history, "location_id").select(
            lit(name).alias("history_name"), "*"
        )
        for name, history in histories.items()
    )
    return first_load_violations.union(merged_violations)


def unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose pickup zone is not in the zone lookup."""
    raw = RawTables(spark, data_dir)
    return zones.trips_without_zone(raw.trips, raw.zone_lookup)


def unmatched_pickup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zone IDs missing from the lookup, with their trip count and total fare."""
    raw = RawTables(spark, data_dir)
    return zones.find_unmatched_pickup_ids(raw.trips, raw.zone_lookup)


def late_arriving_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones that trips referenced before they appeared in any lookup delivery."""
    raw = RawTables(spark, data_dir)
    return zones.find_late_arriving_zones(raw.trips, raw.zone_deliveries)


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row hashes shared by distinct trips."""
    return repeats.find_hash_collisions(RawTables(spark, data_dir).trips)


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that were re-sent with slightly different timestamps."""
    return repeats.find_near_duplicates(RawTables(spark, data_dir).trips)


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rows in each landed file that duplicate earlier trips."""
    return repeats.compute_file_overlap(RawTables(spark, data_dir).trips)


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals with the sum of their charges, per file month and vendor."""
    return amounts.reconcile_totals(RawTables(spark, data_dir).trips)


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled and remaining revenue per month, after netting reversals against charges."""
    return amounts.net_reversals(RawTables(spark, data_dir).trips)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return amounts.find_fare_outliers(RawTables(spark, data_dir).trips)


def stray_pickup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by file month and pickup month to show mismatches between the two."""
    return coverage.compare_file_and_pickup_months(RawTables(spark, data_dir).trips)


def offered_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing days, out-of-month rows and incomplete rows in each published month."""
    raw = RawTables(spark, data_dir)
    return coverage.check_month_completeness(raw.published_trips, raw.trips)


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges in which a vendor reported no trips."""
    return coverage.find_vendor_gaps(RawTables(spark, data_dir).trips)


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a zone's pickups far exceed its trailing mean for the same weekday."""
    return coverage.find_demand_spikes(RawTables(spark, data_dir).trips)
