"""Null-safe comparisons of tables that may contain duplicate rows.

The inputs are unioned and grouped instead of joined. Map-side aggregation then collapses duplicates before
the shuffle, so a heavily duplicated row costs no more than any other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, shiftright

from farehouse.functions.hashing import null_safe_hash
from farehouse.operators.lookup import Lookup


def count_row_occurrences(**dfs: DataFrame) -> DataFrame:
    """Return every distinct row across the inputs, with one count column named after each input."""
    tagged = [
        df.withColumn("_side", lit(index)) for index, df in enumerate(dfs.values())
    ]
    unioned = reduce(DataFrame.unionByName, tagged)
    counts = [
        count_if(col("_side") == index).alias(name) for index, name in enumerate(dfs)
    ]
    return unioned.groupBy(*unioned.drop("_side").columns).agg(*counts)


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, compared on the incoming columns."""
    counts = count_row_occurrences(
        _offered=incoming, _stored=existing.select(*incoming.columns)
    )
    return counts.filter("_stored = 0").drop("_offered", "_stored")


def find_new_rows_prefiltered(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like ``find_new_rows``, but for a small ``incoming``: only existing rows with a matching hash are shuffled."""
    row_hash = null_safe_hash(incoming.columns)
    return find_new_rows(
        incoming,
        Lookup(incoming.select(row_hash.alias("key")).distinct(), "key").matched(
            existing, row_hash
        ),
    )


def compute_checksums(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute per-group checksums that are independent of row order but sensitive to values and duplicates."""
    hashed = df.select(*group_by, null_safe_hash(df.columns).alias("_hash"))
    return hashed.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        bit_xor("_hash").alias("hash_parity"),
        # Pairs of duplicates cancel out under XOR. The sum detects them, and uses 20-bit terms to avoid overflow.
        F.sum(shiftright("_hash", 44)).alias("hash_sum"),
    )
