"""Derive service districts from trips using Louvain community detection (Blondel et al., 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.network.grouping import symmetrize_edges, label_groups, resolve_merges
from farehouse.operators.lookup import Lookup, IterativeLookup
from farehouse.schemas import ROUTE
from farehouse.session import materialize, materialize_with_metrics


class _Level:
    """The graph at one Louvain level, with every edge (``source``, ``target``, ``weight``) in both directions."""

    def __init__(self, edges: DataFrame):
        self.links, metrics = materialize_with_metrics(
            edges, materialize, total=F.sum("weight")
        )
        self.total = metrics["total"] or 1
        degrees = self.links.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        self.alone = IterativeLookup(
            degrees.selectExpr("node", "degree", "node AS `group`", "degree AS volume"),
            "node",
        )

    def sweep(
        self, assignments: Lookup, only_to_heavier: bool = False
    ) -> tuple[Fraction, DataFrame]:
        """Return the modularity of ``assignments`` and new assignments that move all nodes to their best group at once.

        Modularity is exact, so rounding error is never mistaken for an improvement. Two singleton nodes would just
        swap groups, so each level starts with ``only_to_heavier``, allowing moves only to a higher (volume, group ID).
        """
        source_cols = {"degree": "degree", "own": "group", "own_volume": "volume"}
        target_cols = {"other": "group", "volume": "volume"}
        labelled_edges = assignments.attach_each(
            self.links, source=source_cols, target=target_cols
        )
        group_weights = labelled_edges.groupBy(
            "source", *source_cols, *target_cols
        ).agg(
            expr("sum(IF(source = target, 0, weight)) AS tie"),
            expr("sum(IF(other = own, weight, 0)) AS inside"),
        )

        # Modularity gain is the node's edge weight to a group (`tie`) minus the weight expected from the group's volume.
        degree_share = f"degree / {self.total}"
        candidates = group_weights.groupBy("source", *source_cols).agg(
            F.sum("inside").alias("inside"),
            expr(
                f"sum(IF(other = own, tie, 0)) - {degree_share} * (own_volume - degree) AS staying"
            ),
            expr(
                f"max(struct(tie - {degree_share} * volume AS gain, volume, other)) FILTER (WHERE other <> own) AS best"
            ),
        )
        is_heavier = "best.volume > own_volume OR (best.volume = own_volume AND best.other > own)"
        new_group_sql = f"IF(best.gain > staying AND ({is_heavier if only_to_heavier else 'true'}), best.other, own)"
        null_model_term = expr("sum(CAST(degree AS DECIMAL(18, 0)) * own_volume)")
        candidates, metrics = materialize_with_metrics(
            candidates, materialize, inside=F.sum("inside"), by_chance=null_model_term
        )
        modularity = (
            (metrics["inside"] or 0) - Fraction(metrics["by_chance"] or 0) / self.total
        ) / self.total
        return modularity, candidates.selectExpr(
            "source AS node", "degree", f"{new_group_sql} AS `group`"
        )

    def coarsen(self, assignments: Lookup) -> "_Level":
        """Build the next level by contracting each group into a single node."""
        labelled_edges = assignments.attach_each(
            self.links, source={"one": "group"}, target={"other": "group"}
        )
        return _Level(
            labelled_edges.groupBy("one", "other")
            .agg(F.sum("weight"))
            .toDF("source", "target", "weight")
        )


def _with_volumes(assignments: DataFrame) -> Lookup:
    """Add the ``volume`` (total degree) of each node's group."""
    volumes = IterativeLookup(
        assignments.groupBy("group").agg(F.sum("degree").alias("volume")), "group"
    )
    return IterativeLookup(
        volumes.attach(assignments, "group", {"volume": "volume"}), "node"
    )


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``group`` and ``degree`` of every ``node``. Each edge must be given in both directions.

    Nodes move between groups until modularity stops improving. The groups then become the nodes of the
    next level, until a level brings no improvement. The result is deterministic: nothing is random, and
    all sums that decide a move are integers.
    """
    level = _Level(edges)
    merges = [level.alone]
    while merge := _optimize_modularity(level):
        merges.append(merge)
        level = level.coarsen(merge)
    return resolve_merges(merges).drop("volume")


def _optimize_modularity(level: _Level) -> Lookup | None:
    """Return the assignments from the last sweep that improved modularity, or None if the first did not."""
    best_assignments, (best_modularity, proposed) = None, level.sweep(
        level.alone, only_to_heavier=True
    )
    while True:
        assignments = _with_volumes(proposed)
        modularity, proposed = level.sweep(assignments)
        if modularity <= best_modularity:
            return best_assignments
        best_assignments = assignments
        best_modularity = modularity


def find_service_districts(trips: DataFrame) -> DataFrame:
    """Return each zone linked to another by trips, with its weighted degree and its community's smallest ID and size."""
    routes = (
        trips.filter("pulocationid <> dolocationid")
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    edges = (
        symmetrize_edges(routes)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    return label_groups(find_communities(edges)).selectExpr(
        "node AS location_id",
        "degree AS link_count",
        "smallest_node AS community_id",
        "group_size AS community_size",
    )
