"""The silver zone table: cleaned lookup rows and their SCD Type 2 history.

A *delivery* is the zone lookup as received at one ``delivered_at``. When all deliveries are passed together,
the first has a null ``delivered_at`` so that it sorts before every dated one.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lag, lit, struct, when

from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.functions.hashing import with_row_hash
from farehouse.functions.text import normalize_name
from farehouse.functions.times import load_timestamp, resolve_timestamp
from farehouse.operators.history import mark_as_current, build_versions, merge_versions
from farehouse.operators.lookup import Lookup
from farehouse.operators.multisets import count_row_occurrences, find_new_rows
from farehouse.schemas import ZONE_TEXT_COLUMNS
from farehouse.session import run_concurrently
from farehouse.sinks.following import SOURCE_VERSION
from farehouse.sinks.table import Table


def clean_zones(zones: DataFrame) -> DataFrame:
    """Normalize the three text columns and rename ``locationid`` to ``location_id``."""
    normalized_df = zones.withColumns(
        {name: normalize_name(name) for name in ZONE_TEXT_COLUMNS}
    )
    return normalized_df.withColumnRenamed("locationid", "location_id")


def build_initial_versions(
    bronze: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Clean and hash every bronze row and mark it current from ``run_time``. Null and duplicate IDs are kept."""
    return mark_as_current(
        with_row_hash(clean_zones(bronze)).withColumn(
            "start_date", load_timestamp(run_time)
        )
    )


def load_initial_zones(
    bronze_name: str, silver: Table, run_time: datetime | None = None
) -> None:
    """Overwrite the history with one initial version per row of the named bronze zone table."""
    silver.replace(
        build_initial_versions(silver.spark.read.table(bronze_name), run_time)
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one cleaned row per delivery and non-null ID, keeping the row whose text columns sort last."""
    cleaned_df = clean_zones(deliveries.filter("locationid IS NOT NULL"))
    deduped_df = cleaned_df.groupBy("location_id", "delivered_at").agg(
        F.max(struct(*ZONE_TEXT_COLUMNS)).alias("texts")
    )
    return deduped_df.select("location_id", "texts.*", "delivered_at")


def get_rejected_rows(deliveries: DataFrame) -> DataFrame:
    """Return the cleaned rows dropped by deduplication, with a ``reject_reason`` and ``row_count``."""
    columns = ("delivered_at", "location_id", *ZONE_TEXT_COLUMNS)
    counts_df = count_row_occurrences(
        delivered=clean_zones(deliveries).select(*columns),
        won=deduplicate_deliveries(deliveries),
    )
    reason = (
        when(isnull("location_id"), "null_id")
        .when(col("won") > 0, "repeated_row")
        .otherwise("conflicting_row")
    )
    reject_count = col("delivered") - col("won")
    return counts_df.filter(reject_count > 0).select(
        *columns, reason.alias("reject_reason"), reject_count.alias("row_count")
    )


def _build_zone_states(
    deliveries: DataFrame, undated_time: datetime | None = None
) -> DataFrame:
    """Return the deduplicated rows with the history columns up to ``start_date``, plus ``delivered_at``."""
    delivery_time = coalesce("delivered_at", load_timestamp(undated_time))
    deduped_df = deduplicate_deliveries(deliveries).withColumn(
        "ingestion_date", delivery_time
    )
    return with_row_hash(
        deduped_df, exclude=("delivered_at", "ingestion_date")
    ).withColumn("start_date", delivery_time)


def zone_history(
    deliveries: DataFrame, first_time: datetime = FIRST_DELIVERY_TIME
) -> DataFrame:
    """Build the full history from all deliveries. The undated delivery takes effect at ``first_time``."""
    states = _build_zone_states(deliveries, first_time)
    return build_versions(states, "location_id", order_by=["delivered_at"]).drop(
        "delivered_at"
    )


def merge_deliveries(
    deliveries: DataFrame,
    silver: Table,
    rejects: Table | None = None,
    undated_time: datetime | None = None,
) -> None:
    """Merge complete deliveries into the history table, creating it if needed.

    A new ID or changed attributes open a new version and close any previous one; IDs missing from a
    delivery are unchanged. A missing ``delivered_at`` defaults to ``undated_time``. Rows with a null ID,
    rows dropped by deduplication, and late-arriving rows that cannot be merged without changing a
    closed version are written to ``rejects``.

    Closed versions are copied without a shuffle, and the last complete history stays readable. The merge
    is idempotent, so an interrupted run is resumed by rerunning it.
    """
    undated_time = resolve_timestamp(undated_time)
    if "delivered_at" not in deliveries.columns:
        deliveries = deliveries.withColumn("delivered_at", lit(None).cast("timestamp"))
    rejected = _fill_delivery_time(get_rejected_rows(deliveries), undated_time)

    if silver.exists():
        existing_df = silver.read()
        states = _build_zone_states(deliveries, undated_time)
        current_df = _deduplicate_current_versions(
            existing_df.filter("is_current"), rejects
        )
        # On a timestamp tie, a dated delivery supersedes the undated one.
        merged_df = merge_versions(
            current_df, states, "location_id", wins_ties=col("delivered_at").isNotNull()
        )
        history = existing_df.filter("NOT is_current").unionByName(merged_df)
        rejected = rejected.unionByName(_find_late_states(states, existing_df))
    else:
        history = zone_history(deliveries, undated_time)

    writes = [partial(silver.replace, history)]
    if rejects:
        writes.append(partial(_append_rejects, rejected, rejects))
    run_concurrently(silver.spark, writes)


def sync_history(bronze: Table, silver: Table, rejects: Table) -> None:
    """Sync the history with the deliveries in bronze, regardless of arrival order.

    The history is fully rebuilt, so late deliveries are ordered correctly. Versions are retained even if their
    delivery is no longer in the landing store, e.g. because a lookup file was overwritten.
    """
    sync_properties = {SOURCE_VERSION: bronze.version()}
    if silver.properties() == sync_properties:
        return
    deliveries = bronze.read().drop("ingestion_date")
    _append_rejects(
        _fill_delivery_time(get_rejected_rows(deliveries), FIRST_DELIVERY_TIME), rejects
    )
    if silver.exists():
        delivery_times = (
            _fill_delivery_time(deliveries, FIRST_DELIVERY_TIME)
            .select("delivered_at")
            .distinct()
        )
        orphaned_df = Lookup(delivery_times, "delivered_at").unmatched(
            _versions_to_deliveries(silver.read()), "delivered_at"
        )
        deliveries = deliveries.unionByName(orphaned_df)
    silver.replace(zone_history(deliveries), properties=sync_properties)


def _fill_delivery_time(df: DataFrame, undated_time: datetime) -> DataFrame:
    return df.withColumn(
        "delivered_at", coalesce("delivered_at", load_timestamp(undated_time))
    )


def _versions_to_deliveries(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "location_id AS locationid", *ZONE_TEXT_COLUMNS, "start_date AS delivered_at"
    )


def _find_late_states(states: DataFrame, history: DataFrame) -> DataFrame:
    """Return rejects for states that predate their ID's current version and match no version valid at the time."""
    state = states.alias("state")
    version = history.alias("version")
    same_id = "state.location_id = version.location_id"
    predates_current = expr(
        f"{same_id} AND is_current AND state.start_date < version.start_date"
    )
    in_validity_range = (
        "state.start_date BETWEEN version.start_date AND version.end_date"
    )
    matches_history = expr(
        f"{same_id} AND state.row_hash = version.row_hash AND {in_validity_range}"
    )
    late_df = state.join(version, predates_current, "left_semi").join(
        version, matches_history, "left_anti"
    )
    reject_exprs = ("'late_delivery' AS reject_reason", "1L AS row_count")
    return late_df.selectExpr(
        "start_date AS delivered_at", "location_id", *ZONE_TEXT_COLUMNS, *reject_exprs
    )


def _deduplicate_current_versions(
    current_df: DataFrame, rejects: Table | None
) -> DataFrame:
    """Remove null and duplicate IDs left by the initial load, using the same rules as for a delivery."""
    if (
        current_df.groupBy("location_id")
        .count()
        .filter("count > 1 OR location_id IS NULL")
        .isEmpty()
    ):
        return current_df
    if rejects:
        _append_rejects(get_rejected_rows(_versions_to_deliveries(current_df)), rejects)
    max_version = F.max(
        struct("start_date", *ZONE_TEXT_COLUMNS, "ingestion_date", "row_hash")
    ).alias("version")
    non_null_df = current_df.filter("location_id IS NOT NULL")
    return (
        non_null_df.groupBy("location_id")
        .agg(max_version)
        .select("location_id", "version.*")
    )


def _append_rejects(rejected: DataFrame, rejects: Table) -> None:
    rejects.append(
        find_new_rows(rejected, rejects.read()) if rejects.exists() else rejected
    )


def find_attribute_changes(deliveries: DataFrame) -> DataFrame:
    """Return one row per zone attribute that changed since the zone's previous delivery."""
    zone_window = Window.partitionBy("location_id").orderBy("delivered_at")
    lagged_df = deduplicate_deliveries(deliveries).withColumn(
        "before", lag(struct(*ZONE_TEXT_COLUMNS)).over(zone_window)
    )
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in ZONE_TEXT_COLUMNS
    )
    changes = lagged_df.filter("before IS NOT NULL").selectExpr(
        "location_id",
        "delivered_at AS changed_at",
        f"stack({len(ZONE_TEXT_COLUMNS)}, {stack_args}) AS (attribute_name, old_value, new_value)",
    )
    return changes.filter("old_value IS DISTINCT FROM new_value")
