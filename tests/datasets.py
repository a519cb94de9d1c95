"""Small test datasets. All trips, zones and file names are synthetic."""

import os
import random
from datetime import datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME, TRIP_COLUMNS, TRIP_SCHEMA
from farehouse.sinks.table import Table
from farehouse.sources.raw import RAW_SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_trip(
    pickup: str | datetime = "2025-06-10 08:00",
    seconds: float = 600,
    month: str = "2025-06",
    **values,
) -> dict:
    """Build a valid trip record in the standard file for ``month``, with column overrides from ``values``."""
    pickup_time = parse_utc(pickup) if isinstance(pickup, str) else pickup
    row = dict.fromkeys(TRIP_COLUMNS, 0.0) | {
        "vendorid": 1,
        PICKUP_TIME: pickup_time,
        DROPOFF_TIME: pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "file_path": f"yellow_taxi/{month}/yellow_tripdata.parquet",
        "file_name": f"yellow_tripdata_{month}.parquet",
    }
    return row | values


def make_zone(
    locationid,
    borough="North",
    name="Harbour",
    service_zone="Core",
    delivered: str | None = None,
) -> dict:
    row = {
        "locationid": locationid,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
    }
    return row | {"delivered_at": parse_utc(delivered) if delivered else None}


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named raw table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table_name]))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples in ascending order, with nulls first and timestamps in UTC."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def write_trip_file(
    path: Path, rows: list[dict], schema: pa.Schema | None = None
) -> None:
    """Write ``rows`` to a single Parquet file, as a publisher would deliver it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema or to_arrow_schema(TRIP_SCHEMA)), path
    )


def write_landing_files(root: Path, rows: list[dict], by: str = "file_path") -> str:
    """Write trips under ``root``, one file per ``file_path`` (landing layout) or ``file_name`` (published layout)."""
    for path in {row[by] for row in rows}:
        write_trip_file(root / path, [row for row in rows if row[by] == path])
    return str(root)


def write_broken_file(path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("made-up text that is not Parquet")


def corrupt_file_preserving_stat(path: Path) -> None:
    """Zero out a file but preserve its size and timestamps, so the corruption is only detectable on read."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """Return the Parquet files visible to readers of the table, optionally limited to one partition directory."""
    root = Path(table.location.removeprefix("file:"))
    folders = (
        root / part.path
        for part in table.definition().parts
        if part.folder.startswith(partition)
    )
    return {path for folder in folders for path in folder.glob("*.parquet")}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every raw table to ``folder``. Tables that are not provided are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


# Dates, time-of-day offsets, durations and amounts at and around every boundary used by the jobs.
EDGE_CASE_DATES = [
    "2025-05-24",
    "2025-05-25",
    "2025-05-31",
    "2025-06-01",
    "2025-06-08",
    "2025-06-30",
    "2025-12-31",
]
EDGE_CASE_DATES += [
    "2026-06-01",
    "1969-12-31",
    "2026-04-20",
    "2026-05-05",
    "2043-02-28",
]
EDGE_CASE_OFFSETS = [
    0,
    0.25,
    60,
    60.25,
    120.25,
    1800,
    3600,
    3600.5,
    5400.5,
    84600,
    86340,
    86399.999999,
]
EDGE_CASE_DURATIONS = [
    -5,
    0,
    59.5,
    60,
    600,
    1800,
    3600,
    10800,
    10800.5,
    86400,
    86401,
    4e7,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    0.0005,
    0.125,
    1.005,
    2.675,
    7.0,
    7.5,
    8.0,
    9.995,
    -7.0,
    -0.125,
    500.0,
    12500000.0,
]
AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "total_amount",
    "cbd_congestion_fee",
)


def _make_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate trips from low-cardinality values to produce key collisions and ties and to cover every boundary."""
    rows = []
    for _ in range(count):
        row = make_trip(
            parse_utc(rng.choice(EDGE_CASE_DATES))
            + timedelta(seconds=rng.choice(EDGE_CASE_OFFSETS)),
            rng.choice(EDGE_CASE_DURATIONS),
            rng.choice(
                ["2024-12", "2025-06", "2025-07", "2025-11", "2026-01", "2026-06"]
            ),
            vendorid=rng.choice([1, 2, -3]),
            trip_distance=rng.choice([0.0, 0.125, 2.0, 3.5, 100.0, 250000.5]),
            ratecodeid=rng.choice([1, 1, -1, 99]),
            store_and_fwd_flag=rng.choice(["N", "n", " Y", "", "é", "N||1"]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, -1, 2**62 + 1]),
            dolocationid=rng.choice([1, 2, 2, 2, 5, 6, 2**62]),
            payment_type=rng.choice([0, 1, 1, 2, 7]),
            **{name: rng.choice(EDGE_CASE_AMOUNTS) for name in AMOUNT_COLUMNS},
        )
        if rng.random() < 0.4:
            row[rng.choice(TRIP_COLUMNS)] = None
        variants = [
            {},
            {"total_amount": -(row["total_amount"] or 0.0)},
            {"file_path": "yellow_taxi/2025-07/again (1) [a+b] {c} 100%.parquet"},
            {"file_path": "yellow_taxi/2025-11/_again.parquet"},
            {
                PICKUP_TIME: (row[PICKUP_TIME] or parse_utc(EDGE_CASE_DATES[0]))
                + timedelta(seconds=60)
            },
            {"mta_tax": None},
            {"tolls_amount": None},
            {"improvement_surcharge": None},
        ]
        rows += [
            row,
            *(
                row | overrides
                for overrides in rng.sample(variants, rng.choice([0, 0, 1, 3]))
            ),
        ]
    return rows


def _make_edge_case_published_trips(
    rng: random.Random, trips: list[dict]
) -> list[dict]:
    """Generate published trips: most of the landed trips, some new ones, and some with malformed file names."""
    rows = [row for row in rng.sample(trips, 700) if "2025-11" not in row["file_name"]]
    rows += _make_edge_case_trips(rng, 20)[:10]
    rows += [make_trip(month="2026-03", fare_amount=11.0), make_trip(month="2025-13")]
    rows += [make_trip(month="2026-02", **{PICKUP_TIME: None})]
    malformed_names = (
        "yellow_tripdata_2025-08.parquet.tmp",
        "Yellow_tripdata_2025-09.parquet",
        "yellow_tripdata_x.parquet",
    )
    return rows + [make_trip(file_name=name) for name in malformed_names]


def _make_edge_case_zones(rng: random.Random) -> dict[str, list[dict]]:
    """Generate zones with null, duplicate and conflicting IDs, plus one whose attributes change but whose hash does not."""
    texts = [
        "north",
        " NORTH ",
        "South\t",
        "sud ÉST",
        "émile-zola o'park",
        "",
        "  ",
        "N/A",
        "NA",
        "null",
        "Zed",
        None,
    ]
    ids = [None, 1, 1, 2, 3, 5, -1, 2**62]
    lookup = [make_zone(location_id, *rng.choices(texts, k=3)) for location_id in ids]
    lookup += [
        make_zone(location_id) for location_id in [*range(7, 13), *range(100, 131), 200]
    ] + [make_zone(50, "A", None, "B")]
    timestamps = [
        "2025-06-08",
        "2025-06-08 00:01:00.25",
        "2025-12-31",
        "2026-06-01 00:30",
    ]
    updates = [
        make_zone(
            rng.choice([*ids, 4, 4]), *rng.choices(texts, k=3), rng.choice(timestamps)
        )
        for _ in range(60)
    ]
    changes = [("a", "b", None), ("C", None, None), ("A", None, "B")]
    updates += [
        make_zone(50, *attributes, timestamp)
        for attributes, timestamp in zip(changes, timestamps)
    ]
    return {"zone_lookup": lookup, "zone_updates": updates}


def _make_edge_case_csv_lines() -> list[dict]:
    lines = [
        '"LocationID",Borough,,Borough,share,count',
        '007," a, b ",,"",1.5,+3',
        "",
        "   ",
        "\t",
        "1",
    ]
    lines += [
        "2,N/A,NA,null,.5,4,surplus",
        '"-3",x,y,z,2,',
        "9223372036854775808,é,y,z,,5",
        "1.0,x",
        " 4,x,y,z",
    ]
    lines += [
        "+5,x,y,z",
        "+5,x,y,z",
        "#6,x,y,z",
        ",,,",
        "１２,x,y,z",
        "100,north,harbour,core",
    ]
    return [
        {"line_no": 10 * i - 20, "line_text": text} for i, text in enumerate(lines)
    ][::-1]


def _make_edge_case_listing() -> list[dict]:
    months = ("2024-12", "2025-07", "2025-10", "2025-12", "2025-13", "２０２５-08")
    names = [f"yellow_taxi/{month}/yellow_tripdata.parquet" for month in months]
    names += [
        f"yellow_taxi/2025-09/yellow_tripdata.parquet{suffix}"
        for suffix in (" ", "\n", "/part", ".tmp")
    ]
    names += [
        "old/yellow_taxi/2025-06/yellow_tripdata.parquet",
        "yellow_taxi/misc/notes.parquet",
    ]
    names += ["yellow_taxi/a.parquet"]
    updated_at = parse_utc("2026-06-01")
    return [
        {"object_name": name, "size_bytes": size, "updated_at": updated_at}
        for size, name in enumerate(names)
    ]


def _make_edge_case_audits(trips: list[dict]) -> list[dict]:
    findings = cycle(["ok", "fraud", "ok", None, "meter_fault"])
    return [
        row | {"audit_id": audit_id, "finding": next(findings)}
        for audit_id, row in enumerate(trips[::3])
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write raw tables of edge cases, skewed so that duplicates of one trip make up a third of all trips."""
    rng = random.Random(seed)
    trips = _make_edge_case_trips(rng, 500)
    trips += [
        make_trip(pulocationid=location_id, dolocationid=location_id + 1)
        for location_id in [*range(6, 12), *range(100, 130)]
    ]
    trips += [
        make_trip(pulocationid=200, dolocationid=200),
        make_trip(vendorid=8, **{PICKUP_TIME: None}),
    ]
    trips += [
        make_trip(**dict.fromkeys(TRIP_COLUMNS)),
        make_trip(store_and_fwd_flag="N||1", pulocationid=None),
    ]
    trips += [make_trip()] * (len(trips) // 2)
    return write_tables(
        folder,
        trips=trips,
        published_trips=_make_edge_case_published_trips(rng, trips),
        zone_csv_lines=_make_edge_case_csv_lines(),
        landing_objects=_make_edge_case_listing(),
        audited_trips=_make_edge_case_audits(trips),
        **_make_edge_case_zones(rng),
    )
