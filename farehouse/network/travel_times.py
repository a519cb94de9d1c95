"""Travel times between zones, computed as single-source shortest paths over median route durations."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, floor

from farehouse.functions.predicates import PLAUSIBLE_DURATION_RANGE_SECONDS
from farehouse.functions.times import duration_seconds
from farehouse.operators.ranking import exact_quantiles
from farehouse.schemas import ROUTE
from farehouse.session import checkpoint, materialize, materialize_with_metrics


def build_travel_time_edges(trips: DataFrame) -> DataFrame:
    """Return one edge per inter-zone route, with its count of plausible ``trips`` and median ``cost`` in seconds."""
    durations = trips.filter("pulocationid <> dolocationid").select(
        *ROUTE, floor(duration_seconds()).alias("seconds")
    )
    valid_durations = durations.filter(
        col("seconds").between(*PLAUSIBLE_DURATION_RANGE_SECONDS)
    )
    medians = exact_quantiles(
        valid_durations, ROUTE, "seconds", {"median": Fraction(1, 2)}
    )
    return medians.toDF("source", "target", "trips", "cost")


def shortest_paths(
    edges: DataFrame, origins: DataFrame, checkpoint_interval: int = 8
) -> DataFrame:
    """Return the shortest ``distance`` from any origin to each reachable ``node``, breaking ties by fewest ``hops``.

    Runs Bellman-Ford over non-negative costs until convergence, materialising every ``checkpoint_interval`` hops.
    Only nodes that improved in one hop relax their edges in the next. Zero-cost self-loops carry existing distances
    forward, so each hop reads the previous result once and the query plan grows linearly with the number of hops.
    """
    nodes = edges.select("target").union(origins.select("node")).distinct()
    adjacency = edges.selectExpr("source AS node", "target", "cost", "1 AS legs")
    adjacency = materialize(
        adjacency.union(nodes.selectExpr("target", "target", "0L", "0"))
    )
    distances = origins.selectExpr(
        "node", "0L AS distance", "0 AS hops", "true AS improved"
    )
    has_updates = True
    while has_updates:
        for _ in range(checkpoint_interval):
            candidates = (
                distances.join(adjacency, "node")
                .filter("improved OR legs = 0")
                .groupBy(col("target").alias("node"))
            )
            candidate_sql = "struct(distance + cost AS distance, hops + legs AS hops, legs > 0 AS improved)"
            distances = candidates.agg(expr(f"min({candidate_sql}) AS least")).select(
                "node", "least.*"
            )
        distances, metrics = materialize_with_metrics(
            distances, materialize, improved=count_if("improved")
        )
        has_updates = metrics["improved"]
    return distances.drop("improved")


def compute_times_from_hub(trips: DataFrame) -> DataFrame:
    """Return the shortest travel time and leg count from the zone with the most departures to each reachable zone."""
    edges = checkpoint(build_travel_time_edges(trips))
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    hub = departures.orderBy(desc("trips"), "node").limit(1)
    return shortest_paths(edges, hub).toDF("location_id", "travel_seconds", "leg_count")
