"""Rebuilds bronze, silver and gold from the landing store in one restartable job."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farehouse.bronze.loading import load_trips
from farehouse.bronze.zones import load_zone_deliveries
from farehouse.functions.money import exact_sum
from farehouse.functions.times import resolve_timestamp
from farehouse.gold.facts import get_fact_source_properties, trips_with_zone
from farehouse.plans.update import has_dimensional_model, update_dimensional_model
from farehouse.quality.gates import require_equal_counts
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import run_concurrently
from farehouse.silver.trips import to_silver
from farehouse.silver.zones import zone_history
from farehouse.sinks.following import SOURCE_VERSION
from farehouse.sinks.table import Table
from farehouse.sinks.warehouse import Warehouse
from farehouse.sources.files import HadoopFileSystem


def refresh_warehouse(
    landing: str, warehouse: Warehouse, run_time: datetime
) -> list[str]:
    """Run the pending stages of a full refresh, and return their names.

    ``run_time`` is both the load timestamp and the run ID: calling again with the same time resumes the run.
    Every stage overwrites its table, so one that failed before writing its completion marker is safe to rerun.
    The trip and zone branches run concurrently. Gold is published only if a zone lookup has landed and
    its monthly trip counts match bronze and silver. If incremental runs maintain a star schema, it is
    updated from the rebuilt tables and keeps its existing surrogate keys.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(spark, warehouse.root)
    marker_dir = f"{warehouse.root}/_runs/{resolve_timestamp(run_time):%Y%m%dT%H%M%S%f}"
    bronze_trips = warehouse.bronze_trips
    silver_trips = warehouse.silver_trips
    bronze_zone = warehouse.bronze_zone
    silver_zone = warehouse.silver_zone
    executed_stages = []

    def run_stage(name: str, action: Callable[[], None]) -> None:
        if not fs.exists(f"{marker_dir}/{name}"):
            action()
            fs.create_text(f"{marker_dir}/{name}", resolve_timestamp().isoformat())
            executed_stages.append(name)

    def refresh_trips() -> None:
        run_stage("bronze_trips", lambda: load_trips(landing, bronze_trips, run_time))
        run_stage(
            "silver_trips",
            lambda: _rebuild_table(silver_trips, to_silver, bronze_trips),
        )

    def refresh_zones() -> None:
        run_stage(
            "bronze_zone", lambda: load_zone_deliveries(landing, bronze_zone, run_time)
        )
        run_stage(
            "silver_zone",
            lambda: _rebuild_table(silver_zone, zone_history, bronze_zone),
        )

    def validate_row_counts(staged_df: DataFrame) -> None:
        require_equal_counts(
            MONTH_PARTITIONS,
            bronze=bronze_trips.read(),
            silver=silver_trips.read(),
            gold=staged_df,
        )

    def refresh_gold() -> None:
        fact = trips_with_zone(silver_trips.read(), silver_zone.read())
        warehouse.fact_trips.replace(
            fact,
            MONTH_PARTITIONS,
            audit=validate_row_counts,
            properties=get_fact_source_properties(warehouse),
        )

    run_concurrently(spark, [refresh_zones, refresh_trips])
    run_stage("gold_fact_trips", refresh_gold)
    if has_dimensional_model(warehouse):
        run_stage("gold_star_schema", lambda: update_dimensional_model(warehouse))
    return executed_stages


def _rebuild_table(
    target: Table, transform: Callable[[DataFrame], DataFrame], source: Table
) -> None:
    """Overwrite ``target`` and record the source version so that incremental runs can resume from it."""
    target.replace(
        transform(source.read()),
        source.layout().partition_by,
        properties={SOURCE_VERSION: source.version()},
    )


def summarize_fact(fact: DataFrame) -> DataFrame:
    """Return the gold fact table's row count and total fare per file month and borough."""
    return fact.groupBy(*MONTH_PARTITIONS, "borough").agg(
        count("*").alias("row_count"),
        exact_sum("fare_amount").alias("total_fare_amount"),
    )
