"""Incrementally update the star schema while keeping existing surrogate keys stable.

The fact table references dimensions only by key, so renaming or moving a zone requires no fact rewrite.
Dimension loads are idempotent and run before the fact load, so an interrupted run can safely be rerun.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.gold.dimensions import (
    CODE_COLUMNS,
    UNKNOWN_KEY,
    count_code_usage,
    get_current_zones,
    datetime_dimension,
)
from farehouse.gold.star import FACT, build_fact_with_key_audit
from farehouse.operators.ranking import with_row_numbers
from farehouse.quality.gates import require_unique
from farehouse.schemas import MONTH_PARTITIONS, ZONE_TEXT_COLUMNS
from farehouse.session import run_concurrently, create_small_df
from farehouse.sinks.following import SOURCE_VERSION, get_backlog
from farehouse.sinks.layout import Partition
from farehouse.sinks.warehouse import Warehouse


def update_star(warehouse: Warehouse) -> list[Partition]:
    """Sync the dimension and fact tables with the cleaned trips and return the changed month partitions."""
    cleaned_table = warehouse.cleaned_trips
    fact_table = warehouse.table(FACT)
    backlog = get_backlog(cleaned_table, fact_table)
    is_incremental = SOURCE_VERSION in fact_table.properties()
    if is_incremental and not backlog.partitions:
        _update_zone_dimension(warehouse)
        return []

    trips = cleaned_table.read_parts(backlog.parts)
    usage = count_code_usage(trips)
    tasks = [
        partial(_update_zone_dimension, warehouse),
        partial(_extend_datetime_dimension, warehouse, trips),
    ]
    run_concurrently(
        warehouse.spark,
        tasks
        + [
            partial(_extend_code_dimension, warehouse, name, usage)
            for name in CODE_COLUMNS
        ],
    )

    fact_df, key_audit = build_fact_with_key_audit(
        trips, warehouse, "loaded_run", *MONTH_PARTITIONS
    )
    write = (
        partial(fact_table.append, also_clear=backlog.stale)
        if is_incremental
        else fact_table.replace
    )
    write(
        fact_df,
        MONTH_PARTITIONS,
        audit=key_audit,
        properties={SOURCE_VERSION: backlog.version},
    )
    return backlog.partitions


def assign_surrogate_keys(existing_keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the existing (surrogate key, natural key) pairs plus a pair for each new non-null member.

    New members are numbered in ascending order, continuing from the highest existing surrogate key.
    """
    surrogate_key, natural_key = existing_keys.columns
    max_key = max(existing_keys.agg(F.max(surrogate_key)).first()[0] or 0, 0)
    new_members = (
        members.toDF(natural_key)
        .dropna()
        .distinct()
        .join(existing_keys, natural_key, "left_anti")
    )
    return existing_keys.union(
        with_row_numbers(new_members, [natural_key], surrogate_key).withColumn(
            surrogate_key, col(surrogate_key) + max_key
        )
    )


def _update_zone_dimension(warehouse: Warehouse) -> None:
    """Assign surrogate keys to new zones and overwrite all zone attributes with current values (SCD Type 1)."""
    history = warehouse.silver_zone
    dimension = warehouse.table("gold.dim_zone")
    expected_properties = {SOURCE_VERSION: history.version()}
    if dimension.properties() != expected_properties:
        zones = get_current_zones(history.read())
        empty_df = create_small_df(
            warehouse.spark, [], "zone_sk long, location_id long"
        )
        existing_keys = (
            dimension.read().select(*empty_df.columns)
            if dimension.exists()
            else empty_df
        )
        keyed_zones = assign_surrogate_keys(
            existing_keys, zones.select("location_id")
        ).join(zones, "location_id", "left")
        audit = partial(require_unique, key="location_id", what="the current zones")
        dimension.replace(
            keyed_zones.select(*existing_keys.columns, *ZONE_TEXT_COLUMNS),
            audit=audit,
            properties=expected_properties,
        )


def _extend_datetime_dimension(warehouse: Warehouse, trips: DataFrame) -> None:
    dimension = warehouse.table("gold.dim_datetime")
    hours = datetime_dimension(trips)
    dimension.append(
        hours.join(dimension.read(), "datetime_key", "left_anti")
        if dimension.exists()
        else hours
    )


def _extend_code_dimension(warehouse: Warehouse, name: str, usage: DataFrame) -> None:
    dimension = warehouse.table(f"gold.dim_{name}")
    unknown_member = create_small_df(
        warehouse.spark, [(UNKNOWN_KEY, None)], "code_sk long, code long"
    )
    existing_keys = (
        dimension.read().select(*unknown_member.columns)
        if dimension.exists()
        else unknown_member
    )
    dimension.replace(
        assign_surrogate_keys(existing_keys, usage.select(CODE_COLUMNS[name])).hint(
            "rebalance"
        )
    )
