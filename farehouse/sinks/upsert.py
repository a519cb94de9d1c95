"""Keyed upserts into a table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from farehouse.session import checkpoint
from farehouse.sinks.layout import rebalance_for_write, partitions_in
from farehouse.sinks.table import Table


def upsert(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Upsert ``changes``: replace rows with a matching key (null-safe) and insert rows with a new key.

    The key must determine the partition columns; only partitions with changes are rewritten.
    The upsert is idempotent.
    """
    if table.exists():
        changes = checkpoint(changes)
        existing_df = (
            table.read_partitions(partitions_in(changes, partition_by))
            if partition_by
            else table.read()
        )
        changed_keys = changes.select(struct(*key).alias("_key"))
        changes = existing_df.join(
            changed_keys, struct(*key) == col("_key"), "left_anti"
        ).unionByName(changes)
    table.overwrite_partitions(rebalance_for_write(changes, partition_by), partition_by)
