"""Helpers for starting streaming queries that write micro-batches to tables."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Receives a micro-batch and the write ID that tables use as an idempotency key.
BatchWriter = Callable[[DataFrame, str], None]

NUM_STATE_STORES = 8


def start_foreach_batch(
    df: DataFrame,
    writer: BatchWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``writer(batch_df, write_id)`` per micro-batch, checkpointing to ``checkpoint_dir``.

    With a trigger ``interval`` such as "1 minute" the query keeps running; otherwise it processes the available
    data and stops. A replayed batch has the same ``write_id``, which makes table writes idempotent. The write ID
    includes the query ID because batch IDs restart from 0 with a new checkpoint.
    """
    sc = df.sparkSession.sparkContext

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer(batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def create_stateful_session(
    spark: SparkSession, state_stores: int = NUM_STATE_STORES
) -> SparkSession:
    """Create a session for streaming aggregations, with the same config but ``state_stores`` shuffle partitions.

    A stream keeps one state store per shuffle partition, and each writes files for every micro-batch. The usual
    partition count is sized for trip data and is far too high for state bounded by the number of time windows.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            # Spark rejects application-level configs here; they have no effect on a session anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_stores)
    return session
