"""Matching of rows between two tables on a join key, without shuffling full rows.

Only each row's key and file position are shuffled. Matches are encoded as a bitmap with one bit per row, so even
many millions of them can be broadcast to the tasks that read those files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from farehouse.operators.gathering import apply_per_key
from farehouse.operators.lookup import Lookup
from farehouse.session import checkpoint
from farehouse.sinks.layout import Partition, partitions_in
from farehouse.sinks.table import Table


class MatchResult(NamedTuple):
    """A table's ``rows`` with an ``is_matched`` flag, and the ``partitions`` that contain a match.

    ``are_scattered`` is true if the bitmap was too large to broadcast, so the rows are shuffled across tasks.
    """

    rows: DataFrame
    partitions: list[Partition]
    are_scattered: bool


def match_tables(left: Table, right: Table, key: Sequence[str]) -> list[MatchResult]:
    """Flag the rows of each partitioned table whose key also exists in the other, using null-safe equality."""
    sides = [_with_file_numbers(left), _with_file_numbers(right)]
    position_columns = ("_side", "_file", "source_row")
    key_dfs = [
        df.withColumn("_side", lit(side)).select(*key, *position_columns)
        for side, (df, _) in enumerate(sides)
    ]

    def match_by_window(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*key)
        on_both_sides = F.min("_side").over(key_window) < F.max("_side").over(
            key_window
        )
        return (
            df.withColumn("_shared", on_both_sides)
            .filter("_shared")
            .select(*position_columns)
        )

    def match_by_lookup(df: DataFrame) -> DataFrame:
        shared_keys = (
            df.groupBy(*key)
            .agg((F.min("_side") < F.max("_side")).alias("_shared"))
            .filter("_shared")
        )
        return (
            Lookup(shared_keys.select(struct(*key).alias("key")), "key")
            .matched(df, struct(*key))
            .select(*position_columns)
        )

    matched_df = apply_per_key(
        key_dfs[0].union(key_dfs[1]), key, match_by_window, match_by_lookup
    )
    bitmask = expr("bit_or(shiftleft(1L, CAST(source_row % 64 AS INT))) AS bits")
    bitmap = checkpoint(matched_df.groupBy("_side", _word().alias("key")).agg(bitmask))
    return [
        _flag_matches(df, files, bitmap.filter(col("_side") == side))
        for side, (df, files) in enumerate(sides)
    ]


def _with_file_numbers(table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_file`` ID and ``source_row`` index, and the partition values of each file ID."""
    df = table.read_with_source()
    path_columns = [*table.layout().partition_by, "source_file"]
    file_ids = (
        df.select(*path_columns)
        .distinct()
        .withColumn("_file", monotonically_increasing_id())
    )
    lookup = Lookup(file_ids, struct(*path_columns))
    return lookup.attach(df, struct(*path_columns), {"_file": "_file"}).drop(
        "source_file"
    ), lookup.rows.drop("source_file")


def _word() -> Column:
    """Return the key of a row's bitmap word: its file ID and the index of its 64-row block."""
    return struct("_file", expr("source_row DIV 64").alias("word"))


def _flag_matches(df: DataFrame, files: DataFrame, bitmap: DataFrame) -> MatchResult:
    lookup = Lookup(bitmap.select("key", "bits"), "key")
    is_matched = expr("bit_get(_bits, CAST(source_row % 64 AS INT)) <=> 1")
    flagged_df = lookup.attach(df, _word(), {"_bits": "bits"}).withColumn(
        "is_matched", is_matched
    )
    partitions_df = files.join(bitmap.select("key._file").distinct(), "_file").drop(
        "_file"
    )
    partitions = partitions_in(partitions_df, partitions_df.columns)
    return MatchResult(
        flagged_df.drop("_file", "source_row", "_bits"),
        partitions,
        not lookup.is_broadcast,
    )
