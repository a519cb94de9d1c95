"""Score each trip by its deviation from comparable trips to detect meter faults and fraud."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, sqrt, when

from farehouse.functions.times import duration_seconds
from farehouse.operators.lookup import Lookup
from farehouse.operators.ranking import exact_quantiles
from farehouse.schemas import CHARGES, PICKUP_TIME
from farehouse.session import checkpoint


class AnomalyFeature(NamedTuple):
    """A trip feature used for anomaly scoring.

    ``value`` is a log-scale SQL expression, ``peers`` lists the peer group keys, and ``min_spread`` is the lower
    bound on the z-score denominator. ``needs_peers`` disables the fallback to global statistics, against which
    a location-specific charge would always look anomalous.
    """

    value: str
    peers: str
    min_spread: float
    needs_peers: bool = False


_MILES = "greatest(trip_distance, 0D)"
_DISTANCE_BUCKET = f"floor(3 * ln({_MILES} + 0.25D))"
_UNDIRECTED_ROUTE = (
    "least(pulocationid, dolocationid), greatest(pulocationid, dolocationid)"
)
_HAS_BOTH_ZONES = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
_ROUTE = f"{_UNDIRECTED_ROUTE}, {_HAS_BOTH_ZONES}"
_RESIDUAL_AMOUNT = " - ".join(
    ["total_amount", *(f"coalesce({name}, 0D)" for name in CHARGES)]
)

# Use absolute amounts so that a reversal is scored like the charge it cancels.
ANOMALY_FEATURES = {
    "fare_for_distance": AnomalyFeature(
        value="ln((abs(fare_amount) + 1) / (abs(trip_distance) + 1))",
        peers=f"ratecodeid, {_DISTANCE_BUCKET}",
        min_spread=0.08,
    ),
    "fare_for_time": AnomalyFeature(
        value="ln((abs(fare_amount) + 1) / (abs(seconds) / 60 + 5))",
        peers="ratecodeid, floor(4 * ln(abs(seconds) + 60))",
        min_spread=0.1,
    ),
    "fare_for_route": AnomalyFeature(
        value="ln(abs(fare_amount) + 1)",
        peers=_ROUTE,
        min_spread=0.1,
    ),
    "time_for_distance": AnomalyFeature(
        value="asinh(seconds / 30) - ln(abs(trip_distance) + 0.5D)",
        peers=f"hour({PICKUP_TIME}), {_DISTANCE_BUCKET}",
        min_spread=0.15,
    ),
    "distance_for_route": AnomalyFeature(
        value="asinh(2 * trip_distance)",
        peers=_ROUTE,
        min_spread=0.1,
    ),
    "tolls_for_route": AnomalyFeature(
        value="ln(abs(tolls_amount) + 1)",
        peers=_ROUTE,
        min_spread=0.4,
        needs_peers=True,
    ),
    "airport_fee_for_zone": AnomalyFeature(
        value="ln(abs(airport_fee) + 1)",
        peers="pulocationid",
        min_spread=0.15,
        needs_peers=True,
    ),
    "tip_for_fare": AnomalyFeature(
        value="ln(1 + abs(tip_amount) / (abs(fare_amount) + 5))",
        peers="payment_type",
        min_spread=0.1,
    ),
    "total_for_charges": AnomalyFeature(
        value=f"ln(1 + abs({_RESIDUAL_AMOUNT}))",
        peers="vendorid",
        min_spread=0.4,
    ),
}

MIN_PEERS = 5
ANOMALY_THRESHOLD = 6.0

# Histogram bins per unit of feature value.
RESOLUTION = 50

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILES = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "high": Fraction(3, 4)}


def _peer_key(feature_name: str) -> str:
    return f"xxhash64('{feature_name}', {ANOMALY_FEATURES[feature_name].peers})"


def _with_features(trips: DataFrame) -> DataFrame:
    feature_columns = {
        name: expr(feature.value) for name, feature in ANOMALY_FEATURES.items()
    }
    return trips.withColumn("seconds", duration_seconds()).withColumns(feature_columns)


def _compute_peer_stats(trip_features: DataFrame) -> DataFrame:
    """Compute each feature's ``centre`` and ``spread`` per peer group, and globally (rows with null ``peers``).

    Both are derived from quartiles, so they are robust to outliers.
    """
    stack_args = [
        f"{index}, {_peer_key(name)}, rint({name} * {RESOLUTION})"
        for index, name in enumerate(ANOMALY_FEATURES)
    ]
    histogram = (
        trip_features.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (aspect, peers, step)"
        )
        .filter("step IS NOT NULL")
        .groupBy("aspect", "peers", "step")
        .count()
        .withColumn("peers", expr("explode(array(peers, NULL))"))
    )
    quartiles = exact_quantiles(
        histogram, ["aspect", "peers"], "step", QUARTILES, weight="count"
    )
    return quartiles.filter(f"peers IS NULL OR value_count >= {MIN_PEERS}").selectExpr(
        "aspect",
        "peers",
        f"middle / {RESOLUTION} AS centre",
        f"(high - low) / {RESOLUTION * NORMAL_IQR}D AS spread",
    )


def score_anomalies(
    trips: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Add a robust z-score per feature to each trip, using statistics from ``learn_from`` (default: ``trips``).

    ``anomaly_score`` is the L2 norm of the z-scores, ``main_reason`` is the feature with the largest absolute
    z-score, and ``is_anomaly`` flags scores at or above ``threshold``. One pass builds histograms of all features
    per peer group, and a second scores each trip against its groups. Trips with too few peers fall back to global
    statistics unless the feature sets ``needs_peers``. Features that cannot be scored are null and are ignored.
    """
    trip_features = _with_features(trips)
    peer_stats = checkpoint(
        _compute_peer_stats(
            trip_features if learn_from is None else _with_features(learn_from)
        )
    )
    global_stats = {
        row.aspect: (row.centre, row.spread)
        for row in peer_stats.filter("peers IS NULL").collect()
    }

    # Use one lookup per feature: route statistics may be too large to broadcast, but the others are unlikely to be.
    trips_with_stats, z_scores = trip_features, {}
    for index, (name, feature) in enumerate(ANOMALY_FEATURES.items()):
        stat_columns = {f"{name}_centre": "centre", f"{name}_spread": "spread"}
        peer_lookup = Lookup(peer_stats.filter(col("aspect") == index), "peers")
        trips_with_stats = peer_lookup.attach(
            trips_with_stats,
            expr(_peer_key(name)),
            stat_columns,
            before_joins=trip_features,
        )
        global_centre, global_spread = (
            global_stats[index]
            if index in global_stats and not feature.needs_peers
            else (None, None)
        )
        centre = coalesce(f"{name}_centre", lit(global_centre))
        spread = greatest(
            coalesce(f"{name}_spread", lit(global_spread)), lit(feature.min_spread)
        )
        z_scores[name] = (col(name) - centre) / spread

    score = sqrt(
        sum(coalesce(col(name) * col(name), lit(0.0)) for name in ANOMALY_FEATURES)
    )
    return (
        trips_with_stats.withColumns(z_scores)
        .withColumn("_largest", greatest(*map(F.abs, ANOMALY_FEATURES)))
        .withColumn(
            "main_reason",
            coalesce(
                *[
                    when(F.abs(name) == col("_largest"), name)
                    for name in ANOMALY_FEATURES
                ]
            ),
        )
        .select(
            *trips.columns,
            *ANOMALY_FEATURES,
            score.alias("anomaly_score"),
            "main_reason",
        )
        .withColumn("is_anomaly", col("anomaly_score") >= threshold)
    )
