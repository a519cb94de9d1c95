"""The wide trip fact table: trips denormalized with their current pickup zone attributes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farehouse.gold.dimensions import get_current_zones
from farehouse.operators.lookup import Lookup
from farehouse.operators.multisets import count_row_occurrences
from farehouse.quality.gates import require_equal_counts, require_unique
from farehouse.schemas import MONTH_PARTITIONS, TRIP_COLUMNS, ZONE_TEXT_COLUMNS
from farehouse.sinks.catalog import create_or_alter_view, quoted
from farehouse.sinks.following import SOURCE_VERSION, get_backlog
from farehouse.sinks.layout import Partition, partitions_in
from farehouse.sinks.table import Table
from farehouse.sinks.warehouse import Warehouse

ZONES_VERSION = "zones_version"

FACT_VIEW = "gold.trips_with_zone"


def trips_with_zone(
    trips: DataFrame, history: DataFrame, zone_column: str = "pulocationid"
) -> DataFrame:
    """Left join trips to the current zones, keeping one row per trip. Null or unmatched IDs get null zone columns.

    Raises ``QualityError`` if an ID has multiple current versions, since the join would duplicate its trips.
    """
    zones = Lookup(get_current_zones(history), "location_id")
    require_unique(zones.rows, "location_id", "the current zones")
    column_mapping = {name: name for name in zones.rows.columns}
    return zones.attach(
        trips.select(*TRIP_COLUMNS, *MONTH_PARTITIONS), zone_column, column_mapping
    )


def build_fact_trips(
    trips_table_name: str,
    zone_table_name: str,
    fact: Table,
    zone_column: str = "pulocationid",
) -> None:
    """Create or replace the gold trip fact table from the given silver trips and zone tables."""
    reader = fact.spark.read
    fact.replace(
        trips_with_zone(
            reader.table(trips_table_name), reader.table(zone_table_name), zone_column
        ),
        MONTH_PARTITIONS,
    )


def define_fact_view(warehouse: Warehouse) -> None:
    """Expose the fact rows as the view ``FACT_VIEW``. Zones are joined on read, so deliveries need no rewrite."""
    trips, zones = (
        quoted(warehouse.name_of(name)) for name in ("silver.trips", "silver.zone")
    )
    columns = ", ".join(
        [*TRIP_COLUMNS, *MONTH_PARTITIONS, "location_id", *ZONE_TEXT_COLUMNS]
    )
    join_sql = f"{trips} LEFT JOIN {zones} ON is_current AND location_id = pulocationid"
    create_or_alter_view(
        warehouse.spark,
        warehouse.prefix + FACT_VIEW,
        f"SELECT {columns} FROM {join_sql}",
    )


def get_fact_source_properties(warehouse: Warehouse) -> Mapping[str, str]:
    """Return the table properties that mark a fact table as up to date with the silver tables."""
    return {
        SOURCE_VERSION: warehouse.silver_trips.version(),
        ZONES_VERSION: warehouse.silver_zone.version(),
    }


def update_fact_trips(warehouse: Warehouse) -> list[Partition]:
    """Append new silver trips to the fact table, and rewrite partitions whose trips or pickup zones have changed."""
    silver = warehouse.silver_trips
    history = warehouse.silver_zone
    fact = warehouse.fact_trips
    if fact.properties() == get_fact_source_properties(warehouse):
        return []
    backlog = get_backlog(
        silver, fact, also_stale=_find_months_with_outdated_zones(fact, history)
    )
    trips = silver.read_parts(backlog.parts)
    fact.append(
        trips_with_zone(trips, history.read()),
        MONTH_PARTITIONS,
        also_clear=backlog.stale,
        audit=lambda staged: require_equal_counts(
            MONTH_PARTITIONS, silver=trips, gold=staged
        ),
        properties=get_fact_source_properties(warehouse),
    )
    return backlog.partitions


def _find_months_with_outdated_zones(fact: Table, history: Table) -> list[Partition]:
    """Find stale partitions by diffing two zone history versions, so that only one fact column is scanned."""
    processed_version = fact.properties().get(ZONES_VERSION)
    if processed_version in (None, history.version()):
        return []
    if history.definition(processed_version) is None:
        return fact.partitions()
    row_counts = count_row_occurrences(
        before=get_current_zones(history.read(processed_version)),
        now=get_current_zones(history.read()),
    )
    changed_zones = Lookup(
        row_counts.filter("before <> now").select("location_id"), "location_id"
    )
    return (
        []
        if changed_zones.is_empty
        else partitions_in(
            changed_zones.matched(fact.read(), "pulocationid"), MONTH_PARTITIONS
        )
    )
