"""Join a large fact table to a lookup table whose size is not known in advance."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StringType, StructType

from farehouse.session import checkpoint, materialize_with_metrics

# Session config keys and defaults: the broadcast size threshold, and the target number of rows of one
# key per task when the lookup exceeds that threshold.
MAX_BROADCAST_BYTES = ("spark.farehouse.lookup.maxBroadcastBytes", str(64 << 20))
ROWS_PER_TASK = ("spark.farehouse.lookup.rowsPerTask", "250000")

# Hot keys are detected by sampling. This is the expected sample size for one task's worth of rows.
SAMPLES_PER_TASK = 100

# Maximum number of salted keys, which bounds the size of the broadcast hot-key list. Any other key has
# less than 1 / MAX_SALTED_KEYS of the rows and is joined in a single task.
MAX_SALTED_KEYS = 100_000

# A stream cannot be sampled in advance, so every key gets this many salt buckets.
STREAM_SALTS = 32

# Takes a function that resolves lookup columns by name and returns an additional join condition.
Condition = Callable[[Callable[[str], Column]], Column]


class Lookup:
    """A lookup table that is materialised and sized once, then joined to facts on ``key``.

    A small lookup is broadcast to avoid shuffling the facts. A larger one uses a shuffle join with
    salting for hot fact keys. The result is the same either way. Null keys never match; use a struct
    key for a null-safe join on multiple columns.

    Additional whole-table aggregates passed as ``metrics`` are computed in the same pass and stored in ``measured``.
    """

    _broadcast_share = 1.0

    def __init__(self, df: DataFrame, key: Column | str, **metrics: Column):
        conf = df.sparkSession.conf
        keyed = df.withColumn("key", _to_column(key))
        size_bytes = expr(f"sum({_row_size_sql(keyed.schema)})")
        checkpointed, self.measured = materialize_with_metrics(
            keyed, checkpoint, bytes=size_bytes, **metrics
        )
        self.rows = checkpointed.select(*df.columns)
        self.is_empty = self.measured["bytes"] is None
        max_bytes = self._broadcast_share * int(conf.get(*MAX_BROADCAST_BYTES))
        self.is_broadcast = self.is_empty or self.measured["bytes"] <= max_bytes
        self._rows_per_task = int(conf.get(*ROWS_PER_TASK))
        self._prefixed = checkpointed.toDF(
            *[f"_lookup_{name}" for name in checkpointed.columns]
        )

    def attach(
        self,
        facts: DataFrame,
        on: Column | str,
        columns: Mapping[str, str],
        where: Condition | None = None,
        how: str = "left",
        before_joins: DataFrame | None = None,
    ) -> DataFrame:
        """Add lookup columns to the facts; ``columns`` maps each output name to a lookup column.

        If ``facts`` is the result of other joins, pass the original DataFrame as ``before_joins``. It is
        then sampled for hot keys instead, which avoids running those joins just for the sample.
        """
        fact_cols = [f"`{name}`" for name in facts.columns]
        lookup_cols = [
            f"`_lookup_{source}` AS `{name}`" for name, source in columns.items()
        ]
        return self._join(facts, _to_column(on), how, where, before_joins).selectExpr(
            *fact_cols, *lookup_cols
        )

    def attach_each(
        self, facts: DataFrame, /, **columns_by_key: Mapping[str, str]
    ) -> DataFrame:
        """Join the lookup once per fact key column, such as a trip's pickup and dropoff zones."""
        joined = facts
        for key, columns in columns_by_key.items():
            joined = self.attach(joined, key, columns, before_joins=facts)
        return joined

    def matched(self, facts: DataFrame, on: Column | str) -> DataFrame:
        """Return the facts that have a matching lookup row (left semi join)."""
        return self._join(facts, _to_column(on), "left_semi")

    def unmatched(self, facts: DataFrame, on: Column | str) -> DataFrame:
        """Return the facts that have no matching lookup row (left anti join)."""
        return self._join(facts, _to_column(on), "left_anti")

    def _join(
        self,
        facts: DataFrame,
        key: Column,
        how: str,
        where: Condition | None = None,
        before_joins: DataFrame | None = None,
    ) -> DataFrame:
        condition = key == col("_lookup_key")
        if where:
            condition &= where(lambda name: col(f"_lookup_{name}"))
        if self.is_broadcast:
            return facts.join(broadcast(self._prefixed), condition, how)
        return self._salted_join(
            facts, key, condition, how, facts if before_joins is None else before_joins
        )

    def _salted_join(
        self,
        facts: DataFrame,
        key: Column,
        condition: Column,
        how: str,
        sample_source: DataFrame,
    ) -> DataFrame:
        """Join with salting for the keys that are hot in ``sample_source``, replicating their lookup rows per salt."""
        if facts.isStreaming:
            facts, lookup_df = (
                side.withColumn("_salts", lit(STREAM_SALTS))
                for side in (facts, self._prefixed)
            )
        else:
            hot_keys = self._hot_keys(sample_source, key)
            facts, lookup_df = _with_salt_counts(
                facts, key, hot_keys
            ), _with_salt_counts(self._prefixed, col("_lookup_key"), hot_keys)
        # Salt by input partition ID. A row hash would send all duplicates to one task, and a random or sequential
        # salt could assign rows differently when a task is retried, dropping or duplicating some.
        salted_facts = facts.withColumn(
            "_salt", spark_partition_id() % col("_salts")
        ).drop("_salts")
        lookup_df = lookup_df.withColumn(
            "_copy", expr("explode(sequence(0, _salts - 1))")
        ).drop("_salts")
        same_salt = col("_salt") == col("_copy")
        # Force a sort-merge join, or Spark might underestimate the lookup's size and broadcast it anyway.
        return salted_facts.join(
            lookup_df.hint("merge"), condition & same_salt, how
        ).drop("_salt", "_copy")

    def _hot_keys(self, facts: DataFrame, key: Column) -> DataFrame:
        """Return the keys that need more than one task, checkpointed so both sides of the join see the same result."""
        fraction = min(1.0, SAMPLES_PER_TASK / self._rows_per_task)
        sampled = facts.select(key.alias("_hot_key")).sample(fraction, seed=0)
        num_salts = ceil(count("*") / (fraction * self._rows_per_task)).cast("int")
        hot_keys = (
            sampled.groupBy("_hot_key")
            .agg(num_salts.alias("_salts"))
            .filter("_salts > 1")
        )
        return checkpoint(hot_keys.orderBy(desc("_salts")).limit(MAX_SALTED_KEYS))


class IterativeLookup(Lookup):
    """A lookup that is rebuilt on every iteration of a loop.

    Each broadcast is first collected on the driver, so memory use accumulates across iterations. The lookup is
    therefore broadcast only if it fits in 1% of the broadcast threshold, and otherwise stays on the executors.
    """

    _broadcast_share = 0.01


def _with_salt_counts(df: DataFrame, key: Column, hot_keys: DataFrame) -> DataFrame:
    """Add the number of salt buckets for each row's key."""
    joined = df.join(broadcast(hot_keys), key.eqNullSafe(col("_hot_key")), "left")
    return joined.withColumn("_salts", coalesce("_salts", lit(1))).drop("_hot_key")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates a row's in-memory size: 8 bytes per field and for overhead, plus string lengths."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{prefix}`{field.name}`."))
        elif isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length({prefix}`{field.name}`), 0)")
    return " + ".join(terms)
