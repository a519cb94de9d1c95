"""Compacts partitions fragmented by many small appends into fewer files."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, pmod, xxhash64

from farehouse.functions.money import cents_to_amount, sum_cents
from farehouse.quality.gates import require_same_rows
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import checkpoint, create_small_df
from farehouse.sinks.layout import Partition
from farehouse.sinks.table import Table

MAX_ROWS_PER_FILE = 2_000_000


def get_file_statistics(table: Table) -> DataFrame:
    """Return the file count, row count and maximum rows per file for each partition, without reading data columns."""
    partition_by = table.layout().partition_by
    rows_per_file = (
        table.read_with_source().groupBy(*partition_by, "source_file").count()
    )
    return rows_per_file.groupBy(*partition_by).agg(
        count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("largest_file"),
    )


def compact(table: Table, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Compact partitions with too many or oversized files, and return the pre-compaction file statistics.

    A partition is skipped if no file exceeds ``max_rows_per_file`` and it has at most twice the minimum
    number of files. New files replace the old ones only after an audit confirms that their rows match.
    """
    layout = table.layout()
    stats_before = checkpoint(get_file_statistics(table).filter("files > 0"))
    target_file_counts = {}
    for partition in stats_before.collect():
        min_files = ceil(partition.rows / max_rows_per_file)
        if (
            partition.files > 2 * min_files
            or partition.largest_file > max_rows_per_file
        ):
            target_file_counts[
                tuple(partition[name] for name in layout.partition_by)
            ] = min_files
    if target_file_counts:
        rows_to_compact = table.read_with_source().filter(
            layout.selects(target_file_counts)
        )
        table.overwrite_partitions(
            _one_task_per_file(
                rows_to_compact, layout.partition_by, target_file_counts
            ),
            layout.partition_by,
            max_rows_per_file=max_rows_per_file,
            properties=table.properties(),
            audit=partial(
                require_same_rows,
                table.read_partitions(target_file_counts),
                group_by=layout.partition_by,
            ),
        )
    return stats_before


def _one_task_per_file(
    rows: DataFrame, partition_by: Sequence[str], files: Mapping[Partition, int]
) -> DataFrame:
    """Distribute each table partition's rows evenly across tasks, with one task per output file.

    Rows are assigned by hashing their source file and row position. This avoids skew from large months
    or duplicate rows, and keeps the assignment deterministic across task retries.
    """
    task_offsets = accumulate(files.values(), initial=0)
    task_ranges = [
        ("/".join(partition), offset, num_tasks)
        for (partition, num_tasks), offset in zip(files.items(), task_offsets)
    ]
    # Safe to broadcast: one row per partition directory, regardless of table size.
    task_ranges = broadcast(
        create_small_df(
            rows.sparkSession,
            task_ranges,
            "_partition string, _first_task int, _tasks int",
        )
    )
    task_id = col("_first_task") + pmod(
        xxhash64("source_file", "source_row"), col("_tasks")
    ).cast("int")
    return (
        rows.join(task_ranges, concat_ws("/", *partition_by) == col("_partition"))
        .withColumn("_task", task_id)
        .drop("source_file", "source_row", *task_ranges.columns)
        .repartitionById(sum(files.values()), "_task")
        .drop("_task")
    )


def compact_trips(
    table: Table, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact a trips table, and report each month's row count, total fare and file counts before and after."""
    stats_before = compact(table, max_rows_per_file).select(
        *MONTH_PARTITIONS, col("files").alias("files_before")
    )
    stats_after = (
        table.read_with_source()
        .groupBy(*MONTH_PARTITIONS, "source_file")
        .agg(count("*").alias("rows"), sum_cents("fare_amount").alias("fare"))
        .groupBy(*MONTH_PARTITIONS)
        .agg(
            F.sum("rows").alias("row_count"),
            cents_to_amount(F.sum("fare")).alias("total_fare_amount"),
            count("*").alias("files_after"),
        )
    )
    report = stats_after.join(stats_before, list(MONTH_PARTITIONS))
    return report.select(
        *MONTH_PARTITIONS,
        "row_count",
        "total_fare_amount",
        "files_before",
        "files_after",
    )
