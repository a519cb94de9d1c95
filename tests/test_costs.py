"""Tests of how shuffle volume, output size and rows per task scale with input size. All trips are synthetic."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from farehouse.bronze.trips import to_bronze
from farehouse.network.communities import find_service_districts
from farehouse.quality.columns import profile_columns
from farehouse.quality.repeats import compute_file_overlap
from farehouse.schemas import DROPOFF_TIME, MONTH_PARTITIONS, PICKUP_TIME
from farehouse.session import configure
from farehouse.silver.cleaning import update_cleaned_trips
from farehouse.silver.corrections import upsert_corrections
from farehouse.silver.trips import deduplicate_trips, to_silver
from farehouse.sinks.table import Table
from tests.datasets import list_data_files, frame, collect_sorted_rows, make_trip
from tests.running import collect_stage_metrics


@pytest.fixture
def session(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.farehouse.lookup.rowsPerTask", "1000")
    return session


def generate_trips(
    spark: SparkSession,
    count: int,
    table_name: str = "trips",
    second: str = "id",
    **overrides,
) -> DataFrame:
    """Generate copies of a template trip, with timestamps offset in seconds by the SQL expression ``second``."""
    shifted_times = {
        name: expr(f"timestampadd(SECOND, {second}, {name})")
        for name in (PICKUP_TIME, DROPOFF_TIME)
    }
    template_df = broadcast(frame(spark, table_name, [make_trip(**overrides)]))
    return (
        spark.range(count, numPartitions=4)
        .crossJoin(template_df)
        .withColumns(shifted_times)
        .drop("id")
    )


def test_upsert_shuffles_each_key_once_when_keys_exceed_broadcast_limit(
    session, tmp_path
):
    session.conf.set("spark.farehouse.lookup.maxBroadcastBytes", "50000")
    silver = Table(session, tmp_path / "silver")
    silver.replace(
        to_silver(to_bronze(generate_trips(session, 12_000))), MONTH_PARTITIONS
    )
    published_df = generate_trips(
        session, 6000, "published_trips", "id * 3", fare_amount=12.0
    )
    stages = collect_stage_metrics(
        session, lambda: upsert_corrections(published_df, silver)
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 50 * 18_000

    is_third = expr(f"unix_seconds({PICKUP_TIME}) % 3 = 0").alias("is_third")
    assert collect_sorted_rows(
        silver.read().groupBy("outcome", "fare_amount", is_third).count()
    ) == [
        (None, 10.0, False, 8000),
        ("inserted", 12.0, True, 2000),
        ("replaced", 12.0, True, 4000),
    ]
    assert collect_sorted_rows(silver.read(), "row_hash") == collect_sorted_rows(
        to_silver(silver.read().drop("outcome")), "row_hash"
    )


def test_upsert_handles_hot_keys_and_preserves_files_in_insert_only_partition(
    session, tmp_path
):
    silver = Table(session, tmp_path / "silver")
    existing_trips = [make_trip(vendorid=None), make_trip(vendorid=2)] * 2000 + [
        make_trip(month="2025-07")
    ]
    silver.replace(to_bronze(frame(session, "trips", existing_trips)), MONTH_PARTITIONS)
    july_files = list_data_files(silver, "year=2025/month=07")
    published_trips = [
        make_trip(month="2025-07", vendorid=vendor_id)
        for vendor_id in [None, None, *[3] * 2000]
    ]
    upsert_corrections(frame(session, "published_trips", published_trips), silver)
    assert collect_sorted_rows(
        silver.read().groupBy("month", "vendorid", "outcome").count()
    ) == [
        ("06", 2, None, 2000),
        ("07", None, "replaced", 2),
        ("07", 1, None, 1),
        ("07", 3, "inserted", 2000),
    ]
    assert july_files < list_data_files(silver, "year=2025/month=07")


def test_trips_are_quarantined_without_shuffle(session, tmp_path):
    silver, history, cleaned, quarantine = (
        Table(session, tmp_path / name) for name in "abcd"
    )
    silver.replace(
        to_bronze(generate_trips(session, 3000, vendorid=None)), MONTH_PARTITIONS
    )
    history.replace(session.range(3).toDF("location_id"))
    stages = collect_stage_metrics(
        session, lambda: update_cleaned_trips(silver, history, cleaned, quarantine)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert collect_sorted_rows(quarantine.read().groupBy("reject_reason").count()) == [
        ("missing_required", 3000)
    ]


def test_stored_row_hash_compresses_well_below_64_bytes(session, tmp_path):
    silver = Table(session, tmp_path / "silver")
    trips_df = to_silver(to_bronze(generate_trips(session, 12_000)))
    stages = collect_stage_metrics(
        session,
        lambda: silver.replace(
            trips_df.select("row_hash", *MONTH_PARTITIONS), MONTH_PARTITIONS
        ),
    )
    assert 32 * 12_000 < sum(stage.outputBytes() for stage in stages) < 40 * 12_000


def test_community_detection_does_not_broadcast_zones_of_large_graph(
    spark, monkeypatch
):
    session = configure(spark.newSession())
    original_broadcast = broadcast
    broadcast_row_counts = []
    session.conf.set("spark.farehouse.lookup.maxBroadcastBytes", "1000000")

    def count_and_broadcast(df: DataFrame) -> DataFrame:
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", count_and_broadcast)
    star_edges_df = session.range(2000).selectExpr(
        "id AS pulocationid", "id % 4 AS dolocationid"
    )
    districts_df = (
        find_service_districts(star_edges_df)
        .select("community_id", "community_size")
        .distinct()
    )
    assert collect_sorted_rows(districts_df) == [(hub, 500) for hub in range(4)]
    assert max(broadcast_row_counts) <= 4


def test_deduplication_shuffles_each_trip_once_to_count_and_once_to_write(
    session, tmp_path
):
    duplicates_df = generate_trips(session, 12_000, second="0", month="2025-05")
    landed_df = generate_trips(session, 12_000).union(duplicates_df)
    silver = Table(session, tmp_path / "silver")
    stages = collect_stage_metrics(
        session, lambda: deduplicate_trips(landed_df, silver)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.2 * 12_000
    counts_df = silver.read().groupBy("month", "copy_count", "file_count").count()
    assert collect_sorted_rows(counts_df) == [
        ("05", 12_001, 2, 1),
        ("06", 1, 1, 11_999),
    ]


def test_large_table_scan_is_split_across_tasks_regardless_of_core_count(
    session, tmp_path
):
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    table = Table(session, tmp_path / "table")
    table.replace(
        session.range(600_000, numPartitions=8).selectExpr(
            *[f"xxhash64(id, {n}) AS c{n}" for n in range(8)]
        )
    )
    assert max(
        collect_sorted_rows(table.read().groupBy(spark_partition_id()).count(), "count")
    ) < (300_000,)


def get_max_avg_rows_per_task(stages: list) -> float:
    """Return the highest average number of shuffle read records per task across the stages."""
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_file_overlap_keeps_task_size_bounded_as_input_grows(session, count):
    landed_df = generate_trips(session, count).union(
        generate_trips(session, 5000, second="0", month="2025-07")
    )
    actual = []
    stages = collect_stage_metrics(
        session,
        lambda: actual.extend(
            collect_sorted_rows(
                compute_file_overlap(landed_df), "row_count", "new_trips"
            )
        ),
    )
    assert actual == [(5000, 0), (count, count)]
    assert get_max_avg_rows_per_task(stages) < 4000


def test_distinct_timestamp_counts_are_exact_with_bounded_task_size(session):
    landed_df = generate_trips(session, 15_000).union(
        generate_trips(session, 5000, second="CAST(NULL AS INT)")
    )
    actual = []

    def profile_timestamps() -> None:
        profile_df = profile_columns(landed_df).filter(
            col("column_name").isin(PICKUP_TIME, DROPOFF_TIME)
        )
        actual.extend(
            collect_sorted_rows(profile_df, "row_count", "null_count", "distinct_count")
        )

    assert (
        get_max_avg_rows_per_task(collect_stage_metrics(session, profile_timestamps))
        < 4000
    )
    assert actual == [(20_000, 5000, 15_000)] * 2
