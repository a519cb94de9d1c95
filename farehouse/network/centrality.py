"""Zone centrality using PageRank weighted by trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farehouse.functions.predicates import all_not_null
from farehouse.operators.lookup import Lookup
from farehouse.schemas import ROUTE
from farehouse.session import checkpoint


def compute_pagerank(
    trips: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each zone's PageRank after ``num_iterations``, starting from a uniform distribution. Scores sum to 1.

    In each iteration a zone distributes its score to dropoff zones in proportion to trip counts. The mass
    left over from damping and dangling nodes (zones without pickups) is spread uniformly over all zones.
    """
    routes = checkpoint(
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "trips")
    )
    endpoints = routes.selectExpr(
        "stack(2, source, trips, target, 0L) AS (zone, pickups)"
    )
    zones = Lookup(
        endpoints.groupBy("zone").agg(F.sum("pickups").alias("pickups")),
        "zone",
        count=count("*"),
    )
    if zones.is_empty:
        return zones.rows.selectExpr("zone AS location_id", "0D AS score")

    # Add a zero-weight self-loop to every zone so that zones without incoming edges are not dropped.
    with_pickups = zones.attach(routes, "source", {"pickups": "pickups"})
    transitions = with_pickups.selectExpr(
        "source", "target", "trips / pickups AS share"
    )
    edges = checkpoint(
        transitions.union(zones.rows.selectExpr("zone", "zone", "0D")).hint(
            "rebalance", "target"
        )
    )

    # A zone's score is its inflow from the last iteration plus a base score common to all zones.
    inflow = zones.rows.selectExpr("zone", "0D AS handed")
    base_score = 1 / zones.measured["count"]
    scored_edges = edges.withColumn("handed", lit(0.0))
    for _ in range(num_iterations):
        contribution = col("share") * (col("handed") + base_score)
        next_inflow = scored_edges.groupBy(col("target").alias("zone")).agg(
            (damping * F.sum(contribution)).alias("handed")
        )
        scores = Lookup(next_inflow, "zone", total=F.sum("handed"))
        inflow = scores.rows
        base_score = (1 - scores.measured["total"]) / zones.measured["count"]
        scored_edges = scores.attach(edges, "source", {"handed": "handed"}, how="inner")
    return inflow.selectExpr(
        "zone AS location_id", f"handed + {base_score!r}D AS score"
    )
