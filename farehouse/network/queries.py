"""Entry points that run the network analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.network.centrality import compute_pagerank
from farehouse.network.communities import find_service_districts
from farehouse.network.islands import find_zone_components
from farehouse.network.travel_times import compute_times_from_hub
from farehouse.sources.raw import RawTables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank centrality in the trip network."""
    return compute_pagerank(RawTables(spark, data_dir).trips)


def zone_service_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's connected component in the trip network."""
    raw = RawTables(spark, data_dir)
    return find_zone_components(raw.trips, raw.zone_deliveries)


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest zone to every reachable zone."""
    return compute_times_from_hub(RawTables(spark, data_dir).trips)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service districts that reflect travel patterns better than boroughs do."""
    return find_service_districts(RawTables(spark, data_dir).trips)
