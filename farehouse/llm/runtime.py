"""Spark execution helpers: Arrow UDFs over bounded slices, materialisation and skew join support."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from farehouse.session import materialize, alias_columns

SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def arrow_function(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that operates on whole Arrow batches."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(on_batch, return_type)


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to Arrow slices of about ``slice_bytes`` of text to bound task memory.

    ``func`` never receives null text, and a text larger than ``slice_bytes`` is not split.
    """

    def apply_in_slices(texts, *columns):
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1).tolist(),
            len(texts),
        ]
        results = [
            func(*(column[start:end] for column in (texts, *columns)))
            for start, end in pairwise(boundaries)
        ]
        return pa.concat_arrays(results)

    return arrow_function(apply_in_slices, return_type)(
        sanitize_text(text), *extra_columns
    )


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage so they survive executor loss, and clean up their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def summary(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by a numeric key, for joining to data that may be skewed on that key.

    Adaptive query execution only splits a hot key across tasks when the join itself shuffles both sides.
    Passing the key through an aggregate hides this side's existing partitioning from the planner.
    """
    return (
        rows.groupBy(col(key).alias("_key"))
        .agg(F.min(key).alias(key), *alias_columns(aggregates))
        .drop("_key")
    )
