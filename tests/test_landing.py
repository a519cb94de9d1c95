"""Tests for monthly ingestion planning, the landing store and the landed file readers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.functions.paths import LANDED_TRIP_FILE
from farehouse.functions.times import resolve_timestamp
from farehouse.landing.inspection import audit_listing
from farehouse.landing.planning import (
    landed_months,
    find_missing_months,
    get_target_months,
)
from farehouse.landing.queries import raw_table_shapes
from farehouse.landing.store import LandingStore
from farehouse.schemas import TRIP_COLUMNS
from farehouse.session import create_small_df
from farehouse.sources.inferred_csv import read_csv_inferred
from farehouse.sources.raw import RawTables
from farehouse.sources.trip_files import read_landed_trips, union_files_by_name
from farehouse.sources.zone_files import read_landed_deliveries, read_zone_csv
from tests.datasets import (
    frame,
    write_landing_files,
    collect_sorted_rows,
    make_trip,
    write_broken_file,
    write_tables,
    write_trip_file,
    make_zone,
)


def make_listing_df(spark, *object_names):
    return create_small_df(
        spark, [(name,) for name in object_names], "object_name string"
    )


def collect_months(df):
    return [row.year_month for row in df.collect()]


def test_target_months_span_year_boundary_and_include_run_month(spark):
    assert collect_months(get_target_months(spark, "2025-11", "2026-01")) == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]
    assert collect_months(get_target_months(spark, "2025-11", "2025-10")) == []
    default_months = collect_months(get_target_months(spark))
    assert (default_months[0], default_months[-1]) == (
        "2025-06",
        f"{resolve_timestamp():%Y-%m}",
    )


def test_landed_months_are_sorted_and_ignore_unrelated_objects(spark):
    unrelated_objects = [
        "green_taxi/2025-09/yellow_tripdata.parquet",
        "yellow_taxi/2025-10/checksums.txt",
    ]
    listing_df = make_listing_df(
        spark,
        LANDED_TRIP_FILE % "2025-08",
        *unrelated_objects,
        LANDED_TRIP_FILE % "2025-06",
    )
    assert collect_months(landed_months(listing_df)) == ["2025-06", "2025-08"]


@pytest.mark.parametrize(
    ("landed", "missing"),
    [
        ([], ["2025-06", "2025-07", "2025-08"]),
        (["2025-06"], ["2025-07", "2025-08"]),
        (["2025-06", "2025-07", "2025-08"], []),
        (["2025-07", "2024-01", "2031-02"], ["2025-06", "2025-08"]),
    ],
)
def test_missing_months_are_target_months_not_yet_landed(spark, landed, missing):
    listing_df = make_listing_df(spark, *(LANDED_TRIP_FILE % month for month in landed))
    assert (
        collect_months(find_missing_months(listing_df, run_month="2025-08")) == missing
    )


def test_landed_files_are_read_by_column_name_and_unrelated_objects_are_ignored(
    spark, tmp_path
):
    partial_schema = pa.schema([("PULocationID", pa.int32()), ("VendorID", pa.int32())])
    write_trip_file(
        tmp_path / "yellow_taxi/2025-06/a.parquet",
        [{"PULocationID": 5, "VendorID": 2}],
        partial_schema,
    )
    for name in (
        "yellow_taxi/2025-06/a.parquet.tmp",
        "yellow_taxi/loose.parquet",
        "green_taxi/2025-06/a.parquet",
    ):
        write_broken_file(tmp_path / name)
    (row,) = read_landed_trips(spark, str(tmp_path)).collect()
    expected_values = {
        "vendorid": 2,
        "pulocationid": 5,
        "file_path": "yellow_taxi/2025-06/a.parquet",
    }
    assert row.asDict() == dict.fromkeys(TRIP_COLUMNS) | expected_values


def test_union_files_by_name_keeps_columns_from_all_files(spark, tmp_path):
    for month, row in {
        "2025-01": {"a": 1, "b": 2},
        "2025-02": {"c": 5, "a": 3},
    }.items():
        schema = pa.schema(dict.fromkeys(row, pa.int64()))
        write_trip_file(tmp_path / f"yellow_tripdata_{month}.parquet", [row], schema)
    write_broken_file(tmp_path / "Yellow_tripdata_2025-03.parquet")
    assert collect_sorted_rows(
        union_files_by_name(spark, str(tmp_path)), "a", "b", "c"
    ) == [(1, 2, None), (3, None, 5)]


def test_csv_types_are_inferred_after_replacing_null_tokens(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "id;share;name;huge;void\n007;1;N/A;1;\nNA;.5;x;99999999999999999999;null\n"
    )
    df = read_csv_inferred(spark, str(tmp_path / "zones.csv"), separator=";")
    assert dict(df.dtypes) == {"id": "bigint", "share": "double"} | dict.fromkeys(
        ["name", "huge", "void"], "string"
    )
    assert collect_sorted_rows(df) == [
        (None, 0.5, "x", "99999999999999999999", None),
        (7, 1.0, None, "1", None),
    ]


def test_multipart_lookup_csv_preserves_all_records_and_repeated_headers(
    spark_as_for_large_data,
):
    spark = spark_as_for_large_data
    header = "LocationID,Borough,Zone,service_zone"
    lines = [
        header if line_no % 10 == 0 else f"{line_no},North,Harbour,Core"
        for line_no in range(100)
    ]
    lines_df = create_small_df(
        spark, enumerate(lines), "line_no long, line_text string"
    )
    zones_df = read_zone_csv(spark, LandingStore.scratch(spark).land_zone_csv(lines_df))
    assert len(zones_df.inputFiles()) > 1
    assert collect_sorted_rows(zones_df, "locationid") == [(None,)] * 9 + [
        (line_no,) for line_no in range(100) if line_no % 10
    ]


def test_delivery_lands_unchanged_and_cannot_be_overwritten(spark, tmp_path):
    store = LandingStore(spark, tmp_path)
    deliveries_df = frame(
        spark,
        "zone_updates",
        [make_zone(1, "", None), make_zone(None, delivered="2025-07-01 04:00:00.5")],
    )
    store.land_deliveries(deliveries_df)
    with pytest.raises(FileExistsError):
        store.land_deliveries(deliveries_df)
    assert collect_sorted_rows(
        read_landed_deliveries(spark, store.root)
    ) == collect_sorted_rows(deliveries_df)


def test_landing_store_is_readable_as_raw_tables(spark, tmp_path):
    trips = [
        make_trip(),
        make_trip(file_path="yellow_taxi/2025-06/again (1) a+b 100%.parquet"),
        make_trip(month="2025-07"),
    ]
    store = LandingStore(spark, write_landing_files(tmp_path / "the store", trips[:2]))
    store.land_trips(frame(spark, "trips", trips[2:]))
    (tmp_path / "the store/yellow_taxi/2025-06/empty.parquet").touch()
    initial_zone = make_zone(1, delivered="2025-06-01")
    zone_update = make_zone(2, delivered="2025-07-01")
    store.land_deliveries(frame(spark, "zone_updates", [initial_zone, zone_update]))

    raw = RawTables(spark, store.root)
    for table_name, expected_rows in {
        "trips": trips,
        "zone_lookup": [initial_zone],
        "zone_updates": [zone_update],
    }.items():
        assert collect_sorted_rows(raw.read(table_name)) == collect_sorted_rows(
            frame(spark, table_name, expected_rows)
        )
    audit_df = audit_listing(raw.landing_objects, raw.trips).selectExpr(
        "status", "size_bytes > 0 AS has_bytes"
    )
    assert collect_sorted_rows(audit_df) == [("no_rows", False)] + [("ok", True)] * 3


def test_raw_table_shape_reflects_file_schema(spark, tmp_path):
    path = f"{write_tables(tmp_path, trips=[make_trip()])}/trips.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["airport_fee", "cbd_congestion_fee"]), path
    )
    assert ("trips", 1, 19) in collect_sorted_rows(
        raw_table_shapes(spark, str(tmp_path))
    )
