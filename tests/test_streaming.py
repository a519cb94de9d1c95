"""Check that streaming jobs produce consistent tables with out-of-order trips and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.cli import START_SETTINGS
from farehouse.functions.paths import with_file_month_partitions
from farehouse.landing.store import LandingStore
from farehouse.schemas import PICKUP_TIME
from farehouse.silver.zones import zone_history
from farehouse.sinks.table import Table
from farehouse.sources.trip_files import stream_landed_trips
from farehouse.streaming.batches import create_stateful_session
from farehouse.streaming.busy_periods import filter_busy_periods, stream_periods
from farehouse.streaming.layers import (
    stream_into_bronze,
    stream_into_silver,
    stream_zone_deliveries,
)
from farehouse.streaming.revenue import (
    compute_daily_revenue,
    stream_closing_days,
    stream_revenue_by_month,
    stream_sliding_windows,
)
from farehouse.streaming.reversals import stream_cancellations
from tests.datasets import (
    parse_utc,
    frame,
    write_landing_files,
    collect_sorted_rows,
    make_trip,
    make_zone,
)
from tests.running import count_shuffled_and_written_rows


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Force a replay of the last micro-batch by simulating a crash between its write and its checkpoint commit."""
    commits = (
        path for path in (checkpoint_dir / "commits").iterdir() if path.name.isdigit()
    )
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, table_cls=Table: table_cls(spark, tmp_path / name)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that lands each batch of trips, runs the query after each, then replays the last batch."""
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "progress"

    def run_batches(start_query, *batches):
        for trips in [*batches, None]:
            if trips:
                write_landing_files(landing_dir, trips)
            else:
                delete_last_checkpoint_commit(checkpoint_dir)
            query = start_query(
                with_file_month_partitions(
                    stream_landed_trips(spark, str(landing_dir))
                ),
                str(checkpoint_dir),
            )
            query.awaitTermination()
        assert query.lastProgress.batchId == len(batches) - 1

    return run_batches


def test_bronze_ingests_each_file_once_and_silver_deduplicates_per_month(
    tmp_path, table
):
    bronze = table("bronze")
    silver = table("silver")
    quarantine = table("quarantine")
    resent_path = "yellow_taxi/2025-06/again.parquet"

    def land_and_process(trips):
        stream_into_bronze(
            write_landing_files(tmp_path / "landing", trips),
            bronze,
            str(tmp_path / "first"),
        ).awaitTermination()
        stream_into_silver(
            bronze.read_stream(), silver, quarantine, str(tmp_path / "second")
        ).awaitTermination()

    land_and_process([make_trip(extra=None), make_trip(extra=None)])
    land_and_process(
        [
            make_trip(extra=None, file_path=resent_path),
            make_trip(vendorid=None, file_path=resent_path),
            make_trip(month="2024-12"),
        ]
    )
    delete_last_checkpoint_commit(tmp_path / "first")
    delete_last_checkpoint_commit(tmp_path / "second")
    land_and_process([])
    assert bronze.read().filter("ingestion_date IS NOT NULL").count() == 5
    assert collect_sorted_rows(silver.read(), "month", "extra") == [
        ("06", None),
        ("12", 0.0),
    ]
    assert collect_sorted_rows(quarantine.read(), "vendorid") == [(None,)]


@pytest.mark.parametrize("character", "[]{}*?\\")
def test_stream_rejects_glob_characters_in_file_names_to_prevent_duplicates(
    spark, tmp_path, character
):
    write_landing_files(
        tmp_path,
        [
            make_trip(),
            make_trip(file_path=f"yellow_taxi/2025-06/copy {character}.parquet"),
        ],
    )
    with pytest.raises(ValueError, match="cannot stream .*copy"):
        stream_landed_trips(spark, str(tmp_path))


def test_micro_batch_applies_multiple_updates_to_same_zone(spark, tmp_path, table):
    store = LandingStore(spark, tmp_path / "landing")
    silver = table("zone")
    checkpoint_dir = tmp_path / "p"
    zone_updates = [
        make_zone(1, borough, delivered=f"2025-0{month}-01")
        for month, borough in enumerate("ABAC", start=6)
    ]
    for deliveries in (zone_updates[:1], zone_updates[1:], []):
        if deliveries:
            store.land_deliveries(frame(spark, "zone_updates", deliveries))
        else:
            delete_last_checkpoint_commit(checkpoint_dir)
        stream_zone_deliveries(
            store.root, silver, str(checkpoint_dir)
        ).awaitTermination()
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        zone_history(frame(spark, "zone_updates", zone_updates))
    )


def test_late_trip_updates_revenue_for_its_pickup_month(feed, table):
    report = table("report")
    feed(
        lambda trips_df, checkpoint_dir: stream_revenue_by_month(
            trips_df, report, checkpoint_dir
        ),
        [make_trip(), make_trip("2043-01-01", fare_amount=None)],
        [make_trip(month="2026-05", fare_amount=0.125)],
    )
    assert collect_sorted_rows(report.read()) == [
        ("2025-06", 10.13, 4.0, 2),
        ("2043-01", 0.0, 2.0, 0),
    ]


def test_pickup_counts_in_four_sliding_windows_even_with_null_borough(
    spark, feed, table
):
    windows = table("windows")
    zones_df = frame(spark, "zone_lookup", [make_zone(2)])
    feed(
        lambda trips_df, checkpoint_dir: stream_sliding_windows(
            trips_df, zones_df, windows, checkpoint_dir
        ),
        [make_trip("2026-01-01 00:15", month="2026-01")],
        [make_trip("2026-01-01 00:14:59", month="2026-02")],
    )
    window_starts = [
        "2025-12-31 23:15",
        "2025-12-31 23:30",
        "2025-12-31 23:45",
        "2026-01-01 00:00",
        "2026-01-01 00:15",
    ]
    expected = [
        (parse_utc(start), None, trip_count)
        for start, trip_count in zip(window_starts, [1, 2, 2, 2, 1])
    ]
    assert (
        collect_sorted_rows(windows.read(), "window_start", "borough", "trip_count")
        == expected
    )


def test_late_pickup_merges_two_periods_across_month_boundary(feed, table):
    periods = table("periods")
    feed(
        lambda trips_df, checkpoint_dir: stream_periods(
            trips_df, periods, checkpoint_dir
        ),
        [
            make_trip("2025-06-30 23:20"),
            make_trip("2025-07-01 00:20"),
            make_trip("2025-07-01 00:50:01"),
        ],
        [make_trip("2025-06-30 23:50", month="2025-09")],
    )
    assert collect_sorted_rows(filter_busy_periods(periods.read())) == [
        (1, parse_utc("2025-06-30 23:20"), parse_utc("2025-07-01 00:20"), 3)
    ]
    assert collect_sorted_rows(periods.read(), "events") == [(1,), (3,)]


def test_reversal_matches_charge_once_regardless_of_arrival_order(feed, table):
    def make_billed_trips(month, *vendor_totals):
        return [
            make_trip(month=month, vendorid=vendor, total_amount=total)
            for vendor, total in vendor_totals
        ]

    matches = table("matches")
    feed(
        lambda trips_df, checkpoint_dir: stream_cancellations(
            trips_df, table("billed"), matches, checkpoint_dir
        ),
        make_billed_trips(
            "2025-06", (1, 5.0), (2, -6.0), (3, 7.0), (3, -7.0), (4, 8.0), (5, 0.0)
        ),
        make_billed_trips(
            "2026-05", (1, -5.0), (1, -5.0), (2, 6.0), (3, -7.0), (4, -7.5), (5, -0.0)
        ),
    )
    assert collect_sorted_rows(matches.read(), "vendorid", "cancelled_amount") == [
        (1, 5.0),
        (2, 6.0),
        (3, 7.0),
    ]


@pytest.mark.parametrize(
    "job",
    [stream_into_silver, stream_cancellations, stream_periods, stream_sliding_windows],
)
def test_rows_shuffled_and_written_by_small_batch_do_not_grow_with_history(
    spark, tmp_path, job
):
    def measure_batch_rows(history: list[dict], root: Path) -> int:
        first_table = Table(spark, root / "first")
        second_table = Table(spark, root / "second")
        zones = [make_zone(1)]
        args_by_job = {
            stream_periods: [first_table],
            stream_sliding_windows: [frame(spark, "zone_lookup", zones), first_table],
        }

        def land_and_process(trips: list[dict]) -> None:
            stream_df = with_file_month_partitions(
                stream_landed_trips(spark, write_landing_files(root / "landing", trips))
            )
            job(
                stream_df,
                *args_by_job.get(job, [first_table, second_table]),
                str(root / "progress"),
            ).awaitTermination()

        land_and_process([make_trip(), *history])
        reversal = make_trip(
            total_amount=-10.0, file_path="yellow_taxi/2025-06/late.parquet"
        )
        return count_shuffled_and_written_rows(
            spark, lambda: land_and_process([reversal])
        )

    days = [f"2025-{month:02}-{day:02}" for month in (2, 3, 7) for day in range(2, 12)]
    cancelled_trips = [
        make_trip(day, total_amount=total) for day in days for total in (5.0, -5.0)
    ]
    assert (
        0
        < measure_batch_rows([], tmp_path / "short")
        == measure_batch_rows(cancelled_trips, tmp_path / "long")
    )


def test_state_store_count_is_set_in_isolated_session(spark):
    stateful_session = create_stateful_session(
        SparkSession.builder.config(map=START_SETTINGS).getOrCreate(), state_stores=3
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, stateful_session)
    ] == ["8", "3"]
    assert (
        stateful_session.conf.get("spark.sql.parquet.outputTimestampType")
        == "TIMESTAMP_MICROS"
    )


def test_late_trips_go_to_side_output_without_changing_finalized_daily_totals(
    feed, table
):
    daily_totals = table("days")
    late_trips = table("diverted")
    july_batch = [
        make_trip(pickup, month="2025-07")
        for pickup in ("2025-06-23 23:59", "2025-06-24")
    ]
    feed(
        lambda trips_df, checkpoint_dir: stream_closing_days(
            trips_df, daily_totals, late_trips, checkpoint_dir
        ),
        [make_trip("2025-06-23"), make_trip("2043-01-01")],
        [*july_batch, make_trip(month="2025-07", **{PICKUP_TIME: None})],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(compute_daily_revenue(daily_totals.read()))
    ] == [
        (1, 10.0, 1, 10.0, True),
        (1, 10.0, 0, 0.0, False),
        (1, 10.0, 0, 0.0, False),
    ]
    assert collect_sorted_rows(late_trips.read(), PICKUP_TIME) == [
        (None,),
        (parse_utc("2025-06-23 23:59"),),
    ]
