"""Table writes are atomic and idempotent, delete no files, and are visible through the catalog."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.quality.gates import QualityError, require_no_violations
from farehouse.session import create_small_df
from farehouse.sinks.catalog import create_database, external_table_name
from farehouse.sinks.table import Table
from farehouse.sinks.upsert import upsert
from farehouse.sources.files import HadoopFileSystem
from farehouse.streaming.batches import start_foreach_batch
from tests.datasets import list_data_files, collect_sorted_rows, write_broken_file
from tests.running import SimulatedCrash, stopped_before_move

MONTH_PARTITION_COLUMNS = ["month"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "month string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, tmp_path / "odd [name] 100%")
    seeded_table.replace(rows(("06", 1), ("07", 2)), MONTH_PARTITION_COLUMNS)
    return seeded_table


def test_replace_removes_old_rows_without_deleting_files(table, rows, tmp_path):
    old_file_names = {path.name for path in list_data_files(table)}
    table.replace(rows(("08", 3)), MONTH_PARTITION_COLUMNS)
    assert collect_sorted_rows(table.read()) == [("08", 3)]
    assert old_file_names < {path.name for path in tmp_path.rglob("*.parquet")}


def test_overwrite_partitions_preserves_files_in_other_partitions(table, rows):
    june_files = list_data_files(table, "month=06")
    table.overwrite_partitions(rows(("07", 5), ("08", 6)), MONTH_PARTITION_COLUMNS)
    assert collect_sorted_rows(table.read()) == [("06", 1), ("07", 5), ("08", 6)]
    assert list_data_files(table, "month=06") == june_files
    table.overwrite_partitions(
        rows(), MONTH_PARTITION_COLUMNS, also_clear=[("06",), ("08",)]
    )
    assert collect_sorted_rows(table.read()) == [("07", 5)]


def test_append_is_idempotent_per_write_id(table, rows):
    for write_id in ("first/try", "first/try", "second"):
        table.append(rows(("06", 9)), MONTH_PARTITION_COLUMNS, write_id=write_id)
    assert collect_sorted_rows(table.read()) == [
        ("06", 1),
        ("06", 9),
        ("06", 9),
        ("07", 2),
    ]


def test_failed_audit_leaves_table_unchanged(table, rows):
    with pytest.raises(QualityError, match="negative"):
        table.replace(
            rows(("06", -1)),
            MONTH_PARTITION_COLUMNS,
            audit=lambda df: require_no_violations(df.filter("value < 0"), "negative"),
        )
    assert collect_sorted_rows(table.read()) == [("06", 1), ("07", 2)]


@contextmanager
def stopped_at_step(fatal: int) -> Iterator[None]:
    """Simulate a crash before the file rename or catalog statement at zero-based index ``fatal``, if reached."""
    step_counter = count()

    def inject_crash(original: Callable) -> Callable:
        def wrapper(*args):
            if next(step_counter) == fatal:
                raise SimulatedCrash
            return original(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", inject_crash(HadoopFileSystem.move))
        patch.setattr(SparkSession, "sql", inject_crash(SparkSession.sql))
        yield


@pytest.mark.parametrize(
    ("write", "new"),
    [
        ("append", [("06", 1), ("07", 2), ("07", 5), ("08", 6)]),
        ("overwrite_partitions", [("06", 1), ("07", 5), ("08", 6)]),
        ("replace", [("07", 5), ("08", 6)]),
    ],
)
def test_write_is_atomic_and_retryable_after_crash_at_any_step(
    spark, warehouse, rows, write, new
):
    old, snapshots = [("06", 1), ("07", 2)], []
    for crash_step in range(6):
        table = warehouse.table(f"bronze.stopped_{crash_step}")
        table.replace(rows(*old), MONTH_PARTITION_COLUMNS)
        pre_write_dfs = spark.table(table.name), table.read()
        with stopped_at_step(crash_step):
            getattr(table, write)(
                rows(("07", 5), ("08", 6)), MONTH_PARTITION_COLUMNS, write_id="load"
            )
        snapshots.append(
            (
                collect_sorted_rows(spark.table(table.name)),
                collect_sorted_rows(table.read()),
            )
        )
        getattr(table, write)(
            rows(("07", 5), ("08", 6)), MONTH_PARTITION_COLUMNS, write_id="load"
        )
        assert [
            collect_sorted_rows(df) for df in (*pre_write_dfs, spark.table(table.name))
        ] == [old, old, new]
    assert snapshots == [(old, old), *[(old, new)] * 4, (new, new)]


def test_append_uses_single_rename_regardless_of_file_count(table, rows, monkeypatch):
    move_results = []
    original_move = HadoopFileSystem.move
    monkeypatch.setattr(
        HadoopFileSystem,
        "move",
        lambda fs, *paths: move_results.append(original_move(fs, *paths)),
    )
    table.append(
        rows(*[("06", value) for value in range(9)]),
        MONTH_PARTITION_COLUMNS,
        max_rows_per_file=1,
    )
    assert (len(move_results), len(list_data_files(table, "month=06"))) == (1, 10)


def test_deleting_unused_files_leaves_rows_unchanged(table, rows):
    with stopped_before_move(lambda target: True):
        table.replace(rows(("09", 9)), MONTH_PARTITION_COLUMNS)
    old_july_files = list_data_files(table, "month=07")
    table.overwrite_partitions(rows(("07", 5)), MONTH_PARTITION_COLUMNS)
    *replaced_files, orphaned_dir = (
        Path(path.removeprefix("file:")) for path in table.unused_paths()
    )
    assert (
        set(replaced_files) == old_july_files and (orphaned_dir / "month=09").is_dir()
    )
    for path in replaced_files:
        path.unlink()
    assert collect_sorted_rows(table.read()) == [("06", 1), ("07", 5)]


def test_read_stream_excludes_replaced_rows(spark, rows, tmp_path):
    table = Table(spark, tmp_path / "table")
    table.replace(rows(("06", 1), ("07", 2)), MONTH_PARTITION_COLUMNS)
    table.overwrite_partitions(rows(("07", 5)), MONTH_PARTITION_COLUMNS)
    stream_df, streamed_rows = table.read_stream(), []
    table.append(rows(("08", 6)), MONTH_PARTITION_COLUMNS)
    start_foreach_batch(
        stream_df,
        lambda batch_df, write_id: streamed_rows.extend(collect_sorted_rows(batch_df)),
        str(tmp_path / "p"),
    ).awaitTermination()
    assert streamed_rows == [("06", 1), ("07", 5), ("08", 6)]


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    table, rows
):
    table.append(
        rows(("08", 3)).selectExpr("*", "'x' AS note"), MONTH_PARTITION_COLUMNS
    )
    assert collect_sorted_rows(table.read()) == [
        ("06", 1, None),
        ("07", 2, None),
        ("08", 3, "x"),
    ]
    with pytest.raises(ValueError, match="stored as"):
        table.append(
            rows().selectExpr("month", "double(value) AS value"),
            MONTH_PARTITION_COLUMNS,
        )
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(rows())


def test_table_interoperates_with_plain_parquet_reads_and_writes(spark, tmp_path, rows):
    rows(("06", 1)).write.partitionBy("month").parquet(str(tmp_path / "plain"))
    table = Table(spark, tmp_path / "plain")
    table.append(rows(("07", 2)), MONTH_PARTITION_COLUMNS)
    assert collect_sorted_rows(table.read(), "month", "value") == [("06", 1), ("07", 2)]
    assert spark.read.parquet(table.location).count() == 2


def test_catalog_reflects_partitioned_unpartitioned_and_empty_writes(
    spark, warehouse, rows
):
    table = warehouse.table("silver.things")
    for values, partition_by in [
        ([("06", 1)], MONTH_PARTITION_COLUMNS),
        ([("07", 2)], MONTH_PARTITION_COLUMNS),
        ([("08", 3)], []),
        ([], []),
    ]:
        table.replace(rows(*values), partition_by)
        assert collect_sorted_rows(spark.table(table.name), "month", "value") == values


def test_register_creates_external_table_at_existing_location(
    spark, warehouse, rows, tmp_path
):
    rows(("06", 1)).write.partitionBy("month").parquet(str(tmp_path / "odd name 100%"))
    table = warehouse.table("bronze.theirs", tmp_path / "odd name 100%")
    for _ in range(2):
        table.register()
        assert collect_sorted_rows(spark.table(table.name)) == [(1, "06")]
    external_table = spark.catalog.getTable(
        external_table_name(table.name, table.location, table.layout())
    )
    assert external_table.tableType == "EXTERNAL" and table.version() is None


def test_catalog_read_prunes_partitions(spark, warehouse, rows):
    table = warehouse.table("bronze.things")
    table.replace(rows(("06", 1), ("07", 2)), MONTH_PARTITION_COLUMNS)
    for path in list_data_files(table, "month=06"):
        write_broken_file(path)
    assert collect_sorted_rows(spark.table(table.name).filter("month = '07'")) == [
        ("07", 2)
    ]


def test_replace_does_not_drop_managed_table(spark, warehouse, rows, tmp_path):
    table = warehouse.table("gold.precious")
    create_database(spark, f"{warehouse.prefix}gold", str(tmp_path / "managed"))
    rows(("06", 1)).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(rows(("07", 2)))
    assert collect_sorted_rows(spark.table(table.name)) == [("06", 1)]


def test_upsert_replaces_rows_using_null_safe_key_matching(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    upsert(table, rows((None, 1), ("06", 2)), ["month"])
    for _ in range(2):
        upsert(table, rows((None, 3), ("07", 4)), ["month"])
        assert collect_sorted_rows(table.read()) == [(None, 3), ("06", 2), ("07", 4)]
