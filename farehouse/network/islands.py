"""Connected components of the zone graph: groups of zones with no trips to or from other groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from farehouse.functions.predicates import all_not_null
from farehouse.network.grouping import symmetrize_edges, label_groups, resolve_merges
from farehouse.operators.lookup import Lookup
from farehouse.schemas import ROUTE
from farehouse.session import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component (``group``) of every ``node`` that appears in an edge (``source``, ``target``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration in
    expectation, so even a long chain takes O(log n) iterations, and the edge count never grows.
    """
    merges = []
    edges, remaining_edges = materialize(edges), True
    while remaining_edges:
        candidates = symmetrize_edges(edges).selectExpr(
            "source AS node", "explode(array(source, target)) AS candidate"
        )
        representative = expr(
            f"min_by(candidate, xxhash64(candidate, {len(merges)})) AS `group`"
        )
        merge = Lookup(candidates.groupBy("node").agg(representative), "node")
        merges.append(merge)
        labelled_edges = merge.attach_each(
            edges, source={"one": "group"}, target={"other": "group"}
        )
        contracted = labelled_edges.selectExpr(
            "least(one, other) AS source", "greatest(one, other) AS target"
        )
        edges, metrics = materialize_with_metrics(
            contracted.filter("source <> target").distinct(),
            materialize,
            edges=count("*"),
        )
        remaining_edges = metrics["edges"]
    return resolve_merges(merges)


def find_zone_components(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone on a trip between known zones, with its component's smallest zone ID and size."""
    zone_lookup = Lookup(zones.select("locationid").distinct(), "locationid")
    routes = trips.select(*ROUTE).distinct()
    edges = zone_lookup.attach_each(
        routes,
        pulocationid={"source": "locationid"},
        dolocationid={"target": "locationid"},
    )
    components = connected_components(
        edges.select("source", "target").filter(all_not_null("source", "target"))
    )
    return label_groups(components).selectExpr(
        "node AS location_id", "smallest_node AS island_id", "group_size AS island_size"
    )
