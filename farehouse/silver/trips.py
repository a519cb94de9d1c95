"""Bronze-to-silver trip transformations: hashing, validation and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, replace, when

from farehouse.functions.hashing import with_row_hash
from farehouse.functions.paths import file_month
from farehouse.functions.predicates import is_incomplete
from farehouse.operators.gathering import apply_per_key
from farehouse.operators.lookup import Lookup
from farehouse.schemas import (
    DROPOFF_TIME,
    MONTH_PARTITIONS,
    PICKUP_TIME,
    TRIP_COLUMNS,
    TRIP_KEY,
)
from farehouse.session import run_concurrently
from farehouse.sinks.following import SOURCE_VERSION, get_backlog
from farehouse.sinks.layout import Partition, rebalance_for_write
from farehouse.sinks.table import Table


def to_silver(bronze: DataFrame, null_safe_hash: bool = False) -> DataFrame:
    """Move ``ingestion_date`` to the end and append a hash of all other columns."""
    ordered_columns = sorted(bronze.columns, key=lambda name: name == "ingestion_date")
    return with_row_hash(bronze.select(*ordered_columns), null_safe=null_safe_hash)


def append_trips(
    bronze_name: str,
    silver: Table,
    load_id: str | None = None,
    null_safe_hash: bool = False,
) -> None:
    """Hash every row of the named bronze table and append it to silver.

    Rows are not deduplicated against silver. Passing a ``load_id`` makes the append idempotent.
    """
    silver_df = to_silver(silver.spark.read.table(bronze_name), null_safe_hash)
    silver.append(silver_df, MONTH_PARTITIONS, write_id=load_id)


def sync_months(bronze: Table, silver: Table) -> list[Partition]:
    """Incrementally sync silver with bronze, and return the months that were appended to, changed or removed.

    For months that only received appends, just the new rows are hashed. The sync is idempotent.
    """
    backlog = get_backlog(bronze, silver)
    if backlog.partitions or not silver.exists():
        silver_df = to_silver(bronze.read_parts(backlog.parts))
        silver.append(
            silver_df,
            MONTH_PARTITIONS,
            also_clear=backlog.stale,
            properties={SOURCE_VERSION: backlog.version},
        )
    return backlog.partitions


def with_reject_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation rule a trip fails, or null. Amounts never cause a rejection."""
    zone_lookup = Lookup(zones.select("locationid").distinct(), "locationid")
    joined_df = zone_lookup.attach_each(
        trips,
        pulocationid={"_pickup_zone": "locationid"},
        dolocationid={"_dropoff_zone": "locationid"},
    )
    reason = (
        when(is_incomplete(), "missing_required")
        .when(expr(f"({DROPOFF_TIME} >= {PICKUP_TIME}) IS NOT TRUE"), "bad_times")
        .when(expr("_pickup_zone IS NULL OR _dropoff_zone IS NULL"), "unknown_zone")
    )
    return joined_df.withColumn("reject_reason", reason).drop(
        "_pickup_zone", "_dropoff_zone"
    )


def clean_trips(
    trips: DataFrame, zones: DataFrame, cleaned: Table, quarantine: Table
) -> None:
    """Overwrite ``cleaned`` with the valid trips, and ``quarantine`` with the rejected trips and their reasons."""
    flagged_df = with_reject_reason(trips, zones)
    valid_df = flagged_df.filter("reject_reason IS NULL").drop("reject_reason")
    rejected_df = rebalance_for_write(
        flagged_df.filter("reject_reason IS NOT NULL"), MONTH_PARTITIONS
    )
    run_concurrently(
        cleaned.spark,
        [
            lambda: cleaned.replace(valid_df, MONTH_PARTITIONS),
            lambda: quarantine.replace(rejected_df, MONTH_PARTITIONS),
        ],
    )


def distinct_trips(raw_trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its earliest file month, copy count and file count.

    Rows are compared column by column because ``row_hash`` does not encode null positions. The month
    is aggregated as an integer because a string would force a sort-based aggregation of all rows.
    Duplicates share a trip key, so one shuffle on it serves both the per-file and per-trip counts.
    """
    month_number = replace(file_month(), lit("-")).cast("int")

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        counts_per_file = df.groupBy(*TRIP_COLUMNS, "file_path").agg(
            count("*").alias("copies")
        )
        return counts_per_file.groupBy(*TRIP_COLUMNS).agg(
            F.min(month_number).alias("earliest"),
            F.sum("copies").alias("copy_count"),
            count("*").alias("file_count"),
        )

    trips = apply_per_key(raw_trips, TRIP_KEY, aggregate_duplicates)
    return trips.selectExpr(
        *TRIP_COLUMNS,
        "lpad(CAST(earliest DIV 100 AS STRING), 4, '0') AS year",
        "lpad(CAST(earliest % 100 AS STRING), 2, '0') AS month",
        "copy_count",
        "file_count",
    )


def deduplicate_trips(raw_trips: DataFrame, silver: Table) -> None:
    """Overwrite ``silver`` with the deduplicated trips. ``raw_trips`` must have a ``file_path`` column."""
    silver.replace(
        rebalance_for_write(distinct_trips(raw_trips), MONTH_PARTITIONS, bulk=True),
        MONTH_PARTITIONS,
    )
