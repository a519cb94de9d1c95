"""Surrogate keys for trips, which have no ID in the source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from farehouse.operators.ranking import nulls_last, with_row_numbers
from farehouse.schemas import TRIP_COLUMNS, TRIP_SORT_COLUMNS


def with_trip_keys(trips: DataFrame, straight_from_files: bool = False) -> DataFrame:
    """Assign ``trip_sk`` from 1 in chronological order. Keys are deterministic regardless of storage layout.

    The input partition ID breaks ties between duplicate trips, spreading them across tasks to limit skew.
    With ``straight_from_files``, ties are also broken within each partition. This is only safe for rows read
    directly from files: after a shuffle, a retried task may receive its rows in a different order.
    """
    tiebreaker = (
        monotonically_increasing_id() if straight_from_files else spark_partition_id()
    )
    df = trips.select(*TRIP_COLUMNS, tiebreaker.alias("origin"))
    return with_row_numbers(
        df, [*nulls_last(TRIP_SORT_COLUMNS), "origin"], "trip_sk"
    ).drop("origin")
