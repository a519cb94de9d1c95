"""Helpers shared by the graph algorithms that merge nodes into groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from farehouse.operators.lookup import Lookup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, with ``source`` and ``target`` swapped."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def resolve_merges(merges: Sequence[Lookup]) -> DataFrame:
    """Map each original node to its final group by applying the ``node``-to-``group`` merges in order."""
    assignments = merges[0].rows
    for merge in merges[1:]:
        with_next_group = merge.attach(assignments, "group", {"_next": "group"})
        assignments = with_next_group.withColumn(
            "group", coalesce("_next", "group")
        ).drop("_next")
    return assignments


def label_groups(assignments: DataFrame) -> DataFrame:
    """Add the ``smallest_node`` and the ``group_size`` of each node's group."""
    groups = assignments.groupBy("group").agg(
        F.min("node").alias("smallest_node"), count("*").alias("group_size")
    )
    return Lookup(groups, "group").attach(
        assignments, "group", {name: name for name in ("smallest_node", "group_size")}
    )
