"""Tests that bronze loads handle reruns, crashes and bad files without losing or duplicating rows."""

from pathlib import Path

import pyarrow as pa
import pytest

from farehouse.bronze.backfill import backfill_months
from farehouse.bronze.drift import load_drifted_trips
from farehouse.bronze.loading import append_new_files, load_trips, read_load_manifest
from farehouse.bronze.trips import read_months, replace_months
from farehouse.session import JOB_ERRORS
from farehouse.sinks.table import Table
from tests.datasets import (
    parse_utc,
    list_data_files,
    frame,
    write_landing_files,
    collect_sorted_rows,
    corrupt_file_preserving_stat,
    make_trip,
    write_broken_file,
    write_trip_file,
)
from tests.running import stopped_before_move

MONDAY = parse_utc("2026-01-05")
TUESDAY = parse_utc("2026-01-06")
JUNE_FILE = make_trip()["file_path"]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def bronze(spark, tmp_path):
    return Table(spark, tmp_path / "bronze")


@pytest.fixture
def record(spark, tmp_path):
    return Table(spark, tmp_path / "record")


def test_rebuild_partitions_by_source_folder_and_discards_crashed_run(landing, bronze):
    write_landing_files(
        landing,
        [make_trip("2007-01-01"), make_trip("2007-01-01"), make_trip(month="2026-01")],
    )
    with stopped_before_move(lambda target: "bronze/write=" in target):
        load_trips(str(landing), bronze, MONDAY)
    load_trips(str(landing), bronze, TUESDAY)
    months = [("2025", "06"), ("2025", "06"), ("2026", "01")]
    assert collect_sorted_rows(bronze.read(), "year", "month", "ingestion_date") == [
        (*month, TUESDAY) for month in months
    ]


@pytest.mark.parametrize("rebuild", [load_trips, load_drifted_trips])
def test_missing_landing_path_fails_without_writing_bronze(landing, bronze, rebuild):
    with pytest.raises(FileNotFoundError):
        rebuild(str(landing), bronze)
    assert not bronze.exists()


def test_replace_months_is_idempotent(spark, landing, bronze):
    load_trips(
        write_landing_files(
            landing,
            [make_trip(), make_trip(month="2025-07"), make_trip(month="2025-07")],
        ),
        bronze,
        MONDAY,
    )
    june_files = list_data_files(bronze, "year=2025/month=06")
    for _ in range(2):
        replace_months(
            frame(spark, "published_trips", [make_trip(month="2025-07")]),
            bronze,
            TUESDAY,
        )
        assert collect_sorted_rows(bronze.read(), "month", "ingestion_date") == [
            ("06", MONDAY),
            ("07", TUESDAY),
        ]
    assert list_data_files(bronze, "year=2025/month=06") == june_files


def test_read_months_prunes_partitions_outside_range(landing, bronze):
    load_trips(
        write_landing_files(
            landing,
            [make_trip(month=month) for month in ("2025-10", "2025-12", "2026-01")],
        ),
        bronze,
    )
    for path in list_data_files(bronze, "year=2025/month=10"):
        write_broken_file(path)
    assert collect_sorted_rows(
        read_months(bronze, "2025-11", "2026-02"), "month", "vendorid"
    ) == [("01", 1), ("12", 1)]


@pytest.fixture
def append(landing, bronze):
    """Provide a function that appends new files and returns failure reasons keyed by file path."""

    def run_append(run_time=TUESDAY):
        report_df = append_new_files(str(landing), bronze, run_time)
        return dict(
            collect_sorted_rows(
                report_df.filter("status = 'failed'"), "file_path", "reason"
            )
        )

    return run_append


@pytest.mark.parametrize("fatal", ["_loaded_files/write=", "bronze/write="])
def test_new_files_are_appended_exactly_once_after_crash(
    landing, bronze, append, fatal
):
    append_new_files(write_landing_files(landing, [make_trip()]), bronze, MONDAY)
    corrupt_file_preserving_stat(landing / JUNE_FILE)
    write_landing_files(
        landing,
        [
            make_trip(file_path="yellow_taxi/2025-06/late [1].parquet"),
            make_trip(month="2025-07"),
        ],
    )
    with stopped_before_move(lambda target: fatal in target):
        append(parse_utc("2026-01-05 12:00"))
    assert append() == append(parse_utc("2026-01-07")) == {}
    assert collect_sorted_rows(bronze.read(), "month", "ingestion_date") == [
        ("06", MONDAY),
        ("06", TUESDAY),
        ("07", TUESDAY),
    ]


@pytest.mark.parametrize(
    ("reason", "write"), [("empty", Path.touch), ("unreadable", write_broken_file)]
)
def test_bad_file_does_not_block_others_and_loads_after_repair(
    landing, bronze, append, reason, write
):
    write_landing_files(
        landing,
        [
            make_trip(month="2025-07"),
            make_trip(file_path="yellow_taxi/2025-06/other.parquet", fare_amount=1.0),
        ],
    )
    write(landing / JUNE_FILE)
    assert append(MONDAY) == append(MONDAY) == {JUNE_FILE: reason}
    write_landing_files(landing, [make_trip()])
    assert append() == {}
    expected = [("06", 1.0, MONDAY), ("06", 10.0, TUESDAY), ("07", 10.0, MONDAY)]
    assert (
        collect_sorted_rows(bronze.read(), "month", "fare_amount", "ingestion_date")
        == expected
    )


def test_hidden_and_misplaced_files_are_reported_and_not_marked_loaded(
    landing, bronze, append
):
    invalid_files = {
        "yellow_taxi/2025-06/_again.parquet": "hidden_name",
        "yellow_taxi/misc/notes.parquet": "misplaced",
    }
    write_landing_files(
        landing, [make_trip(), *(make_trip(file_path=path) for path in invalid_files)]
    )
    assert append() == invalid_files
    assert collect_sorted_rows(load_trips(str(landing), bronze), "status") == [
        ("failed",),
        ("failed",),
        ("loaded",),
    ]
    assert (
        bronze.partitions(),
        collect_sorted_rows(read_load_manifest(bronze), "file_path"),
    ) == ([("2025", "06")], [(JUNE_FILE,)])


def test_rebuild_between_appends_does_not_duplicate_rows(landing, bronze, append):
    append_new_files(write_landing_files(landing, [make_trip()]), bronze)
    load_trips(write_landing_files(landing, [make_trip(month="2025-07")]), bronze)
    write_landing_files(landing, [make_trip(month="2025-08")])
    append()
    assert collect_sorted_rows(bronze.read(), "month") == [("06",), ("07",), ("08",)]


def test_overwritten_file_reloads_its_month_unless_rows_would_be_lost(
    landing, bronze, append
):
    other_path = "yellow_taxi/2025-06/other.parquet"
    append_new_files(
        write_landing_files(
            landing,
            [
                make_trip(),
                make_trip(file_path=other_path, fare_amount=1.0),
                make_trip(month="2025-07"),
            ],
        ),
        bronze,
    )
    july_files = list_data_files(bronze, "year=2025/month=07")
    expected = [("06", 1.0), ("06", 99.0), ("07", 10.0)]
    write_landing_files(landing, [make_trip(fare_amount=99.0)])
    assert append() == {}
    assert collect_sorted_rows(bronze.read(), "month", "fare_amount") == expected
    assert list_data_files(bronze, "year=2025/month=07") == july_files

    (landing / other_path).unlink()
    write_landing_files(landing, [make_trip(fare_amount=50.0)])
    assert append() == {JUNE_FILE: "month_incomplete"}
    assert collect_sorted_rows(bronze.read(), "month", "fare_amount") == expected


def test_append_rejects_table_with_untracked_files(landing, bronze, append):
    load_trips(write_landing_files(landing, [make_trip()]), bronze)
    bronze.append(bronze.read(), bronze.layout().partition_by)
    with pytest.raises(ValueError, match="no record"):
        append()


def test_backfill_fails_whole_month_on_unreadable_file_and_retries_only_failed_months(
    landing, bronze, record
):
    def run_backfill(run_time):
        status_df = backfill_months(str(landing), bronze, record, run_time)
        return collect_sorted_rows(
            status_df, "file_month", "status", "row_count", "incomplete_rows"
        )

    write_landing_files(
        landing,
        [
            make_trip(),
            make_trip(ratecodeid=None),
            make_trip(month="2025-07"),
            make_trip(month="2025-08"),
        ],
    )
    write_broken_file(landing / "yellow_taxi/2025-07/second.parquet")
    (landing / "yellow_taxi/2025-08/empty.parquet").touch()
    june_status = ("2025-06", "loaded", 2, 1)
    august_status = ("2025-08", "failed", 0, 0)
    assert run_backfill(MONDAY) == [
        june_status,
        ("2025-07", "failed", 0, 0),
        august_status,
    ]
    assert collect_sorted_rows(bronze.read(), "month") == [("06",)] * 2

    write_landing_files(
        landing, [make_trip(file_path="yellow_taxi/2025-07/second.parquet")]
    )
    assert run_backfill(TUESDAY) == [
        june_status,
        ("2025-07", "loaded", 2, 0),
        august_status,
    ]
    assert (
        collect_sorted_rows(bronze.read(), "month", "ingestion_date")
        == [("06", MONDAY)] * 2 + [("07", TUESDAY)] * 2
    )


def test_handles_schema_drift_between_files_in_same_month(landing, bronze):
    write_landing_files(landing, [make_trip(passenger_count=2)])
    drifted_schema = pa.schema(
        [
            ("Passenger_Count", pa.float64()),
            ("vendorid", pa.int64()),
            ("remark", pa.string()),
        ]
    )
    write_trip_file(
        landing / "yellow_taxi/2025-06/b.parquet",
        [{"Passenger_Count": 3.0, "vendorid": 7}],
        drifted_schema,
    )
    deviations_df = load_drifted_trips(str(landing), bronze)
    assert collect_sorted_rows(
        bronze.read(), "vendorid", "passenger_count", "fare_amount"
    ) == [(1, 2, 10.0), (7, 3, None)]
    assert deviations_df.filter("deviation = 'missing'").count() == 18
    assert collect_sorted_rows(
        deviations_df.filter("deviation <> 'missing'"),
        "column_name",
        "deviation",
        "found_type",
    ) == [
        ("Passenger_Count", "respelled", "double"),
        ("passenger_count", "retyped", "double"),
        ("remark", "extra", "string"),
        ("vendorid", "retyped", "bigint"),
    ]


@pytest.mark.parametrize("row", [{"passenger_count": 1.5}, {"vendorid": 2**40}])
def test_lossy_cast_to_declared_type_fails_load(landing, bronze, row):
    write_trip_file(
        landing / "yellow_taxi/2025-06/a.parquet",
        [row],
        pa.Table.from_pylist([row]).schema,
    )
    with pytest.raises(JOB_ERRORS, match="which is no"):
        load_drifted_trips(str(landing), bronze)
    assert not bronze.exists()
