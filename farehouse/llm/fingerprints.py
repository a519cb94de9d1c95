"""Document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

A paragraph is a non-empty line. SHAKE-128 expands it into a vector of 128 lanes, and a fingerprint is the
sum of these vectors modulo 2^32, as in the lattice hash of Bellare and Micciancio (1997). The hash is therefore
independent of paragraph order, and inserting or deleting a paragraph adds or subtracts its vector.

The high 16 bits of a paragraph's lane are random. The low 16 bits are plus or minus the square root of its
length, so the low bits of a sum form a random projection of the text that is used to estimate similarity.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    greatest,
    lit,
    lower,
    lpad,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from farehouse.llm.arrays import to_list_array, to_object_array
from farehouse.llm.runtime import map_text_batches, sanitize_text

LANES = 128

_LANE_MASK = (1 << 32) - 1
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the text's fingerprint as an array of ``LANES`` integers. Null or empty text yields all zeros."""
    return map_text_batches(
        lambda texts: _sum_paragraph_vectors(_count_paragraphs(texts)),
        "array<long>",
        text,
    )


def add_fingerprint(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after adding the paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda a, b: (a + b).bitwiseAND(_LANE_MASK))


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after removing the paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda a, b: (a - b).bitwiseAND(_LANE_MASK))


def update_fingerprint(
    base: Column, old_text: Column | str, new_text: Column | str
) -> Column:
    """Return the fingerprint after replacing ``old_text`` with ``new_text``. Only changed paragraphs are hashed."""
    return add_fingerprint(
        base,
        map_text_batches(
            _compute_fingerprint_deltas,
            "array<long>",
            old_text,
            sanitize_text(new_text),
        ),
    )


def aggregate_fingerprints(docs: DataFrame, key: str) -> DataFrame:
    """Group by ``key``, including null keys, and return the combined ``fingerprint`` of each group's texts.

    Use it to compare two copies of a corpus regardless of how they are ordered or split into documents.
    """
    lanes = docs.select(
        col(key).alias("key"), posexplode(fingerprint("text")).alias("lane", "value")
    )
    modular_sum = (F.sum(col("value").cast("decimal(20, 0)")) % (_LANE_MASK + 1)).cast(
        "long"
    )
    lane_sums = lanes.groupBy("key", "lane").agg(modular_sum.alias("value"))
    ordered_lanes = sort_array(collect_list(struct("lane", "value")))["value"]
    return lane_sums.groupBy("key").agg(ordered_lanes).toDF(key, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the length-weighted Jaccard similarity of two texts' paragraphs, from 0 to 1.

    Equal fingerprints return 1, and the standard error is about 0.05. A paragraph repeated within a
    text is weighted by the square of its count.
    """

    def sum_over_lanes(func) -> Column:
        return aggregate(
            zip_with(left, right, func), lit(0).cast("long"), lambda acc, x: acc + x
        )

    dot_product = greatest(
        sum_over_lanes(lambda a, b: _low_int16(a) * _low_int16(b)), lit(0)
    )
    squared_distance = sum_over_lanes(
        lambda a, b: _low_int16(a - b) * _low_int16(a - b)
    )
    return when(left == right, 1.0).otherwise(
        dot_product / greatest(dot_product + squared_distance, lit(1))
    )


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    return lower(
        array_join(transform(lanes, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def _low_int16(lane: Column) -> Column:
    """Return the lane's low 16 bits as a signed integer."""
    return (lane + 0x8000).bitwiseAND(0xFFFF) - 0x8000


def _count_paragraphs(texts: pa.Array) -> list[Counter]:
    return [
        Counter(text.splitlines()) for text in to_object_array(texts.cast(pa.binary()))
    ]


def _compute_fingerprint_deltas(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    deltas = _count_paragraphs(new_texts)
    for delta, old_counts in zip(deltas, _count_paragraphs(old_texts)):
        delta.subtract(old_counts)
    return _sum_paragraph_vectors(deltas)


def _sum_paragraph_vectors(multisets: list[Counter]) -> pa.Array:
    """Sum the paragraph vectors of each multiset. Counts may be negative."""
    entries = [
        (row_index, *entry)
        for row_index, multiset in enumerate(multisets)
        for entry in multiset.items()
        if all(entry)
    ]
    sums = np.zeros((len(multisets), LANES), np.uint32)
    for start in range(0, len(entries), _PARAGRAPH_BATCH_SIZE):
        row_indices, paragraphs, counts = zip(
            *entries[start : start + _PARAGRAPH_BATCH_SIZE]
        )
        unique_rows, row_starts = np.unique(row_indices, return_index=True)
        scaled_vectors = (
            _paragraph_vectors(paragraphs) * np.array(counts).astype(np.uint32)[:, None]
        )
        sums[unique_rows] += np.add.reduceat(
            scaled_vectors, row_starts, dtype=np.uint32
        )
    return to_list_array(
        np.arange(len(multisets) + 1) * LANES, sums.ravel().astype(np.int64)
    )


def _paragraph_vectors(paragraphs: Sequence[bytes]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(4 * LANES) for paragraph in paragraphs
    )
    random_bits = np.frombuffer(digests, "<u4").reshape(-1, LANES)
    # Use an odd weight so that repeats of a paragraph cannot wrap around to zero before 2^32 additions.
    weights = np.array(
        [math.isqrt(len(paragraph)) | 1 for paragraph in paragraphs], np.uint32
    )[:, None]
    return (random_bits & np.uint32(0xFFFF0000)) + np.where(
        random_bits & np.uint32(1), weights, -weights
    )
