"""Match reversals to their charges, regardless of arrival order or delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.hashing import null_safe_hash
from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import week_label
from farehouse.operators.lookup import Lookup
from farehouse.schemas import PICKUP_TIME, TRIP_KEY
from farehouse.sinks.layout import rebalance_for_write, partitions_in
from farehouse.sinks.table import Table
from farehouse.streaming.batches import start_foreach_batch

PARTITION_COLUMNS = ("pickup_week",)
MATCH_KEY = (*TRIP_KEY, "cancelled_amount")


def stream_cancellations(
    trips: DataFrame,
    billed: Table,
    matches: Table,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each cancelled trip to ``matches`` exactly once.

    ``billed`` is a state table with the key and amount of every charge and reversal, partitioned by pickup week.
    Each micro-batch reads only the partitions it touches and filters them to its own keys. A match is emitted by
    the batch that completes the pair, so earlier matches are never read. Charges and reversals are aggregated
    per key rather than joined, so duplicates never produce extra pairs.
    """

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        entries = batch_df.withColumn("is_new", lit(True))
        if billed.exists():
            batch_keys = Lookup(
                batch_df.select(null_safe_hash(MATCH_KEY).alias("key")).distinct(),
                "key",
            )
            existing_entries = batch_keys.matched(
                billed.read_partitions(partitions_in(batch_df, PARTITION_COLUMNS)),
                null_safe_hash(MATCH_KEY),
            )
            entries = entries.unionByName(
                existing_entries.withColumn("is_new", lit(False))
            )
        existing_is_reversal = when(~col("is_new"), col("is_reversal"))
        pairs = entries.groupBy(*MATCH_KEY).agg(
            (F.min("is_reversal") < F.max("is_reversal")).alias("is_complete"),
            (F.min(existing_is_reversal) < F.max(existing_is_reversal)).alias(
                "was_complete"
            ),
        )
        # Write matches first: once the batch is in ``billed``, its new pairs would appear to be already matched.
        matches.append(
            pairs.filter("is_complete AND was_complete IS NOT TRUE").select(*MATCH_KEY),
            write_id=write_id,
        )
        billed.append(
            rebalance_for_write(batch_df.distinct(), PARTITION_COLUMNS),
            PARTITION_COLUMNS,
            write_id=write_id,
        )

    billing_columns = F.abs("total_amount").alias("cancelled_amount"), (
        col("total_amount") < 0
    ).alias("is_reversal")
    transactions = trips.filter(all_not_null(*TRIP_KEY)).filter("total_amount <> 0")
    transactions = transactions.select(
        *TRIP_KEY, *billing_columns, week_label(PICKUP_TIME).alias(*PARTITION_COLUMNS)
    )
    return start_foreach_batch(transactions, write_batch, progress, interval)
