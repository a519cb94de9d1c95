"""Co-locate rows by key for high-cardinality data, where most keys have only a row or two.

Spark's map-side aggregation holds all of a task's rows in memory for such keys without reducing the shuffle.
This module repartitions first instead, scaling the partition count with the row count. Hot keys with enough rows
to fill a task are processed separately, as they do benefit from map-side aggregation and would otherwise cause skew.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from farehouse.operators.lookup import ROWS_PER_TASK, SAMPLES_PER_TASK
from farehouse.session import checkpoint, materialize_with_metrics

Step = Callable[[DataFrame], DataFrame]


def apply_per_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Step,
    hot_key_transform: Step | None = None,
) -> DataFrame:
    """Apply a ``transform`` that processes each key independently, using null-safe key equality.

    All its aggregations and windows that include ``key`` share one shuffle, unless a key column is a float. Hot
    keys use ``hot_key_transform`` if provided. Sampling affects only how rows are routed, never the result.
    """
    spark = df.sparkSession
    key_struct = struct(*key)
    rows_per_task = int(spark.conf.get(*ROWS_PER_TASK))
    fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    sample_counts = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_struct.alias("_hot_key"))
        .count()
    )
    sample_counts, metrics = materialize_with_metrics(
        sample_counts, checkpoint, total=F.sum("count"), most=F.max("count")
    )
    samples_per_task = fraction * rows_per_task
    num_partitions = max(
        ceil((metrics["total"] or 0) / samples_per_task),
        spark.sparkContext.defaultParallelism,
    )
    if (metrics["most"] or 0) < samples_per_task:
        return transform(df.repartition(num_partitions, *key))

    # Safe to broadcast: there are no more hot keys than partitions.
    hot_keys = broadcast(
        sample_counts.filter(col("count") >= samples_per_task).select("_hot_key")
    )
    regular_df, hot_df = (
        df.join(hot_keys, key_struct == col("_hot_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular_df.repartition(num_partitions, *key)).unionByName(
        (hot_key_transform or transform)(hot_df)
    )
