"""Audit the fixity of WARC replicas using Merkle trees.

Each leaf covers a byte range of a file and the records that start in it, and each internal node hashes its
children in order. Trees are small, so they can be built where each replica is stored, or saved at write time.
An audit compares the roots and then descends level by level, reading only the children of mismatched nodes.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from farehouse.llm.runtime import store
from farehouse.llm.warc import SPLIT_BYTES, hash_ranges

FINDING_COLUMNS = (
    "file",
    "scope",
    "status",
    "offset",
    "length",
    "record_id",
    "target_uri",
)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: leaves of ``range_bytes`` under ``height`` levels of nodes with up to ``fan_out`` children.

    The defaults suit files of up to 64 GB. For larger files, the root simply has more children.
    """

    range_bytes: int = 1 << 16
    fan_out: int = 32
    height: int = 4

    def parent(self, level: int) -> Column:
        """Return the parent position for a node at ``level``."""
        return expr(f"position DIV {self.fan_out}" if level + 1 < self.height else "0L")


@dataclass(frozen=True)
class MerkleTrees:
    """One replica's Merkle trees, held as two plain tables: ``leaves`` and internal ``nodes`` (level 1 and up)."""

    leaves: DataFrame
    nodes: DataFrame
    shape: TreeShape

    def level(self, level: int) -> DataFrame:
        """Return the nodes at ``level`` with their ``file``, ``position`` and ``hash``. Level 0 holds the leaves."""
        return self.nodes.filter(col("level") == level) if level else self.leaves


def build_trees(
    archives: DataFrame, shape: TreeShape = TreeShape(), split_bytes: int = SPLIT_BYTES
) -> MerkleTrees:
    """Read each file in a ``list_archives`` listing once and write its Merkle tree to shared storage.

    Rows containing nulls and any extra columns are ignored. Duplicate rows are processed once.
    """
    leaves = store(hash_ranges(archives, shape.range_bytes, split_bytes))
    levels = [leaves]
    for level in range(shape.height):
        children = sort_array(
            collect_list(struct("position", F.hex("hash").alias("hash")))
        )
        grouped_by_parent = levels[-1].groupBy(
            "file", shape.parent(level).alias("parent")
        )
        parent_hashes = grouped_by_parent.agg(
            unhex(sha2(concat_ws(":", lit(level + 1), children["hash"]), 256))
        )
        levels.append(
            parent_hashes.toDF("file", "position", "hash").withColumn(
                "level", lit(level + 1)
            )
        )
    return MerkleTrees(leaves, store(reduce(DataFrame.union, levels[1:])), shape)


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare ``replica`` with ``trusted`` and return ``FINDING_COLUMNS``. The ``status`` depends on the ``scope``:

    - ``file``, for every file: ``intact``, ``corrupt``, ``missing`` (or empty) or ``extra``.
    - ``range``, for each byte range that differs: ``corrupt``, ``missing`` or ``extra``. Copying these
      from the trusted file repairs the replica.
    - ``record``, for each mismatched record: ``moved`` (different offset), ``altered`` (same ID, different content),
      ``lost`` or ``extra``. Offset and length refer to the trusted file, except for extra records.
    """
    if trusted.shape != replica.shape:
        raise ValueError("trees of different shapes cannot be compared")
    shape = trusted.shape

    def union_level(level: int) -> DataFrame:
        trusted_nodes = trusted.level(level).withColumn("trusted", lit(True))
        return trusted_nodes.unionByName(
            replica.level(level).withColumn("trusted", lit(False))
        )

    frontier = roots = union_level(shape.height)
    for level in reversed(range(shape.height)):
        mismatches = _find_unmatched_nodes(frontier, "position", "hash").select(
            "file", col("position").alias("parent")
        )
        children = union_level(level).withColumn("parent", shape.parent(level))
        frontier = children.join(mismatches, ["file", "parent"], "left_semi")
    replica_count = count("*").over(Window.partitionBy("file", "position", "hash"))
    unmatched_leaves = store(
        frontier.withColumn("copies", replica_count).filter("copies = 1")
    )

    findings = {
        "file": _files(roots),
        "range": _ranges(unmatched_leaves, shape),
        "record": _records(unmatched_leaves),
    }
    scoped_findings = (
        df.withColumn("scope", lit(scope)) for scope, df in findings.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), scoped_findings
    ).select(*FINDING_COLUMNS)


def _find_unmatched_nodes(nodes: DataFrame, *columns: str) -> DataFrame:
    """For each file, return the values of ``columns`` that appear in only one replica."""
    return nodes.groupBy("file", *columns).count().filter("count = 1")


def _status(hash_column: str) -> Column:
    """Build an aggregate expression for the status of a group with at most one row from each replica."""
    hash_status = when(F.min(hash_column) == F.max(hash_column), "intact").otherwise(
        "corrupt"
    )
    return (
        when(F.min("trusted"), "missing")
        .when(~F.max("trusted"), "extra")
        .otherwise(hash_status)
        .alias("status")
    )


def _files(roots: DataFrame) -> DataFrame:
    return roots.groupBy("file").agg(_status("hash"))


def _ranges(unmatched_leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return findings for the byte ranges that differ.

    Intact ranges are filtered out: a leaf also mismatches if its last record extends into the next range
    and differs only there.
    """
    ranges = unmatched_leaves.groupBy(
        "file", (col("position") * shape.range_bytes).alias("offset")
    )
    return ranges.agg(
        _status("bytes_hash"), max_by("length", "trusted").alias("length")
    ).filter("status != 'intact'")


def _records(unmatched_leaves: DataFrame) -> DataFrame:
    records = unmatched_leaves.select("file", "trusted", inline("records"))
    grouped_records = records.groupBy(*records.drop("trusted").columns)
    unmatched_records = grouped_records.agg(
        F.max("trusted").alias("trusted"), count("*").alias("copies")
    ).filter("copies = 1")
    flagged_records = unmatched_records
    for column in ("digest", "record_id"):
        other_replica_keys = unmatched_records.select(
            "file", column, (~col("trusted")).alias("trusted")
        ).distinct()
        flagged_records = flagged_records.join(
            other_replica_keys.withColumn(f"same_{column}", lit(True)),
            ["file", column, "trusted"],
            "left",
        )
    status = when(col("same_digest"), "moved").when(col("same_record_id"), "altered")
    status = status.when(col("trusted"), "lost").otherwise("extra")
    return flagged_records.withColumn("status", status).filter(
        "trusted OR status = 'extra'"
    )
