"""Streaming ingestion of bronze trips, silver trips and the zone history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.bronze.retention import filter_retained_rows
from farehouse.bronze.trips import to_bronze
from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.functions.predicates import is_incomplete
from farehouse.operators.multisets import find_new_rows_prefiltered
from farehouse.schemas import MONTH_PARTITIONS, TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.silver.zones import merge_deliveries
from farehouse.sinks.layout import rebalance_for_write, partitions_in
from farehouse.sinks.table import Table
from farehouse.sources.trip_files import stream_landed_trips
from farehouse.sources.zone_files import stream_landed_deliveries
from farehouse.streaming.batches import start_foreach_batch


def stream_into_bronze(
    landing: str,
    bronze: Table,
    progress: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each trip file to bronze exactly once as it lands, adding the micro-batch's load timestamp."""

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        bronze.append(
            filter_retained_rows(to_bronze(batch_df), bronze),
            MONTH_PARTITIONS,
            write_id=write_id,
        )

    return start_foreach_batch(
        stream_landed_trips(bronze.spark, landing, max_files_per_trigger),
        write_batch,
        progress,
        interval,
    )


def stream_into_silver(
    trips: DataFrame,
    silver: Table,
    quarantine: Table,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append trips to silver, deduplicating within each file month, and quarantine incomplete trips.

    ``trips`` is a stream with ``year`` and ``month`` columns. Deduplicating against the silver table catches
    duplicates however late they arrive, without keeping a second copy of all trips in the state store.
    """

    def append_new_trips(batch_df: DataFrame, write_id: str) -> None:
        complete_df = batch_df.filter(~is_incomplete())
        if silver.exists():
            new_df = find_new_rows_prefiltered(
                complete_df,
                silver.read_partitions(partitions_in(complete_df, MONTH_PARTITIONS)),
            )
        else:
            new_df = complete_df.distinct()
        silver.append(
            rebalance_for_write(new_df, MONTH_PARTITIONS, bulk=True),
            MONTH_PARTITIONS,
            write_id=write_id,
        )

    def quarantine_incomplete(batch_df: DataFrame, write_id: str) -> None:
        incomplete_df = rebalance_for_write(
            batch_df.filter(is_incomplete()), MONTH_PARTITIONS
        )
        quarantine.append(incomplete_df, MONTH_PARTITIONS, write_id=write_id)

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        run_concurrently(
            silver.spark,
            [
                partial(step, batch_df, write_id)
                for step in (append_new_trips, quarantine_incomplete)
            ],
        )

    return start_foreach_batch(
        trips.select(*TRIP_COLUMNS, *MONTH_PARTITIONS), write_batch, progress, interval
    )


def stream_zone_deliveries(
    landing: str,
    silver: Table,
    progress: str,
    rejects: Table | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge zone lookup deliveries into the SCD Type 2 history as they land.

    A micro-batch may contain several deliveries. The merge is idempotent, so a replayed batch needs no write ID.
    """

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        merge_deliveries(batch_df, silver, rejects, FIRST_DELIVERY_TIME)

    return start_foreach_batch(
        stream_landed_deliveries(silver.spark, landing), write_batch, progress, interval
    )
