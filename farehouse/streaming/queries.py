"""Queries that replay a folder of raw tables through the streaming jobs. Each returns its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.defaults import FIRST_DELIVERY_TIME
from farehouse.functions.paths import with_file_month_partitions
from farehouse.schemas import PICKUP_TIME, TRIP_COLUMNS, TRIP_KEY
from farehouse.silver.zones import merge_deliveries
from farehouse.sinks.warehouse import create_scratch_table
from farehouse.sources.raw import RawTables
from farehouse.sources.trip_files import stream_landed_trips
from farehouse.streaming import busy_periods, layers, revenue, reversals
from farehouse.streaming.batches import create_stateful_session
from farehouse.streaming.replay import replay_deliveries, replay_trips


def _replay(
    raw: RawTables,
    columns: tuple[str, ...],
    job: Callable[..., StreamingQuery],
    *job_args
) -> None:
    """Replay the given trip columns through ``job(trips, *job_args, checkpoint_dir)``."""

    def start_stream(landing: str, checkpoint_dir: str) -> StreamingQuery:
        return job(
            with_file_month_partitions(stream_landed_trips(raw.spark, landing)),
            *job_args,
            checkpoint_dir
        )

    replay_trips(raw.trips.select(*columns, "file_path"), start_stream)


def stream_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip files into bronze as they land, with exactly-once semantics across restarts."""
    raw = RawTables(spark, data_dir)
    bronze = create_scratch_table(spark)
    replay_trips(
        raw.trips,
        lambda landing, checkpoint_dir: layers.stream_into_bronze(
            landing, bronze, checkpoint_dir
        ),
    )
    return bronze.read()


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into silver, deduplicating within each file month and quarantining incomplete trips."""
    silver = create_scratch_table(spark)
    _replay(
        RawTables(spark, data_dir),
        TRIP_COLUMNS,
        layers.stream_into_silver,
        silver,
        create_scratch_table(spark),
    )
    return silver.read()


def stream_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the zone history from the first lookup, then merge subsequent deliveries as a stream."""
    raw = RawTables(spark, data_dir)
    silver = create_scratch_table(spark)
    merge_deliveries(raw.zone_lookup, silver, undated_time=FIRST_DELIVERY_TIME)
    replay_deliveries(
        raw.zone_updates,
        lambda landing, checkpoint_dir: layers.stream_zone_deliveries(
            landing, silver, checkpoint_dir
        ),
    )
    return silver.read()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue as trips arrive, updating earlier months for late-arriving trips."""
    raw = RawTables(create_stateful_session(spark), data_dir)
    report = create_scratch_table(spark)
    _replay(
        raw,
        (PICKUP_TIME, "fare_amount", "trip_distance"),
        revenue.stream_revenue_by_month,
        report,
    )
    return report.read()


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and fares per borough over one-hour windows that slide every 15 minutes."""
    raw = RawTables(create_stateful_session(spark), data_dir)
    windows = create_scratch_table(spark)
    _replay(
        raw,
        (PICKUP_TIME, "pulocationid", "fare_amount"),
        revenue.stream_sliding_windows,
        raw.zone_lookup,
        windows,
    )
    return windows.read().drop("window_month")


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue that is final once a day closes, routing late-arriving trips to a separate table."""
    daily_totals = create_scratch_table(spark)
    _replay(
        RawTables(spark, data_dir),
        TRIP_COLUMNS,
        revenue.stream_closing_days,
        daily_totals,
        create_scratch_table(spark),
    )
    return revenue.compute_daily_revenue(daily_totals.read()).drop("is_closed")


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect busy periods in each zone by sessionizing pickups as trips arrive."""
    periods = create_scratch_table(spark)
    _replay(
        RawTables(spark, data_dir),
        (PICKUP_TIME, "pulocationid"),
        busy_periods.stream_periods,
        periods,
    )
    return busy_periods.filter_busy_periods(periods.read())


def stream_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals with their charges as both arrive, and list each cancelled trip once."""
    raw = RawTables(spark, data_dir)
    billed_trips = create_scratch_table(spark)
    matches = create_scratch_table(spark)
    _replay(
        raw,
        (*TRIP_KEY, "total_amount"),
        reversals.stream_cancellations,
        billed_trips,
        matches,
    )
    return matches.read()
