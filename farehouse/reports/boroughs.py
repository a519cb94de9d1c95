"""Zone lookup joins and the zone-to-borough mapping used to group reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.text import normalize_name
from farehouse.operators.lookup import Lookup


def join_raw_zone_lookup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join trips to the raw lookup on pickup zone. Duplicate lookup keys produce one row per match."""
    return Lookup(zones, "locationid").attach(
        trips, "pulocationid", {name: name for name in zones.columns}
    )


def get_zone_boroughs(zones: DataFrame) -> DataFrame:
    """Return the minimum normalized borough name per zone ID, so duplicate IDs cannot cause join fan-out."""
    return zones.groupBy("locationid").agg(
        F.min(normalize_name("borough")).alias("borough")
    )


def build_borough_lookup(zones: DataFrame) -> Lookup:
    """Build a borough lookup for enriching trip-level rows, where zone IDs are skewed."""
    return Lookup(get_zone_boroughs(zones), "locationid")


def with_pickup_borough(zone_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough`` to rows already aggregated by ``pulocationid``, which need no skew handling."""
    return zone_totals.join(
        get_zone_boroughs(zones).withColumnRenamed("locationid", "pulocationid"),
        "pulocationid",
        "left",
    )
