"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge
count, and each pair of steps halves the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from farehouse.llm.runtime import store, summary


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node ID. That smallest node gets no row.

    ``input_edges`` has two numeric columns and is treated as undirected. Edges are deduplicated; self-loops
    and edges with a null endpoint are ignored.
    """
    normalized_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = store(normalized_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = summary(edges, "high", least=F.min("low")).withColumnRenamed(
        "high", "low"
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    joined = edges.join(summary(edges, "high", least=F.min("low")), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_lesser").alias("has_lesser"), count("*").alias("degree")
    )
    return nodes.filter("has_lesser AND degree > 1").count() == 0
