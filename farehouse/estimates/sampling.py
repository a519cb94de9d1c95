"""Deterministic weighted sampling, stratified by file month and payment type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, pmod, struct

from farehouse.functions.hashing import null_safe_hash
from farehouse.functions.paths import file_month
from farehouse.operators.lookup import Lookup
from farehouse.operators.ranking import with_running_totals
from farehouse.schemas import TRIP_COLUMNS
from farehouse.sinks.table import Table

STRATUM = ("file_month", "payment_type")

# Maximum number of copies of one trip that a single task writes.
MAX_COPIES_PER_TASK = 100_000


def stratified_sample(
    raw_trips: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``k = ceil(n / sampling_interval)`` rows per stratum of ``n``, with ``sample_weight`` n / k.

    Uses systematic sampling: each stratum is sorted by content hash and every (n / k)-th row is selected,
    starting at a seeded offset. Each row has inclusion probability k / n, and the result is independent
    of the storage layout. Only the 128-bit hashes are shuffled, with duplicates pre-aggregated;
    the sampled rows are fetched by a second scan.
    """
    trips = raw_trips.select(file_month().alias("file_month"), *TRIP_COLUMNS)
    hashes = {
        "high": null_safe_hash(trips.columns, 2 * seed),
        "low": null_safe_hash(trips.columns, 2 * seed + 1),
    }
    hashed = trips.withColumns(hashes)
    join_key = struct(*hashes)
    counts = Lookup(
        _compute_sample_counts(hashed, sampling_interval, seed).select(
            join_key.alias("key"), "draws", "sample_weight"
        ),
        "key",
    )
    sampled = counts.attach(
        hashed,
        join_key,
        {"draws": "draws", "sample_weight": "sample_weight"},
        how="inner",
    )
    return _replicate_rows(sampled.distinct()).select(*trips.columns, "sample_weight")


def _compute_sample_counts(hashed: DataFrame, interval: int, seed: int) -> DataFrame:
    """Return the sampled trip hashes, with the number of copies to sample in ``draws``."""
    hash_counts = hashed.groupBy(*STRATUM, "high", "low").agg(
        count("*").alias("copies")
    )

    def cumulative_draws(position: str) -> Column:
        """Compute ``(position * wanted + start) DIV group_copies``, rearranged to avoid integer overflow."""
        padding = f"(wanted * {interval} - group_copies)"
        return expr(
            f"({position} + ({position} * {padding} + start * {interval}) DIV group_copies) DIV {interval}"
        )

    return (
        with_running_totals(hash_counts, STRATUM, ["high", "low"], ["copies"])
        .withColumn("wanted", expr(f"(group_copies + {interval - 1}) DIV {interval}"))
        .withColumn("start", pmod(null_safe_hash(STRATUM, seed), col("group_copies")))
        .withColumn(
            "draws",
            cumulative_draws("running_copies")
            - cumulative_draws("(running_copies - copies)"),
        )
        .withColumn("sample_weight", col("group_copies") / col("wanted"))
        .filter("draws > 0")
    )


def _replicate_rows(sampled: DataFrame) -> DataFrame:
    """Replicate each row ``draws`` times, splitting large counts into batches across tasks to limit skew."""
    return (
        sampled.withColumn(
            "lot", expr(f"explode(sequence(0L, draws - 1, {MAX_COPIES_PER_TASK}L))")
        )
        .hint("rebalance", "high", "lot")
        .withColumn(
            "copy",
            expr(f"explode(sequence(1L, least(draws - lot, {MAX_COPIES_PER_TASK})))"),
        )
    )


def write_sample(
    raw_trips: DataFrame,
    sample_table: Table,
    sampling_interval: int = 100,
    seed: int = 0,
) -> None:
    """Overwrite ``sample_table`` with a stratified sample of ``raw_trips``, which must have a ``file_path`` column."""
    sample_table.replace(stratified_sample(raw_trips, sampling_interval, seed))
