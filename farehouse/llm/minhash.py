"""Shingle sets, MinHash signatures and locality-sensitive hashing (LSH) bands for finding similar texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    col,
    explode,
    lit,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from farehouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    to_struct_array,
)
from farehouse.llm.runtime import map_text_batches
from farehouse.llm.words import WordBatch, window_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set contains a 64-bit hash of every ``shingle_words`` consecutive words, after ASCII
    lowercasing. A shorter text has a single shingle of all its words; a text without words has none. Two texts
    are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``miss_rate`` is the false negative rate of banding, or of the signature check, for a pair exactly at
    the threshold. It determines the number of bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_size) >= 1
        ):
            raise ValueError(f"not a possible search: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values: the ``miss_rate`` quantile for a pair at the threshold."""
        num_hashes = self.bands * self.band_size
        similarity = Fraction(*self.ratio)
        pmf = (
            math.comb(num_hashes, k)
            * similarity**k
            * (1 - similarity) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array column."""
        return map_text_batches(self._shingle_lists, "array<long>", text)

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's ``n_shingles``, 128-bit ``digest`` and ``signature`` (empty for an empty set)."""
        return map_text_batches(
            self._sketches, "n_shingles long, digest binary, signature array<int>", text
        )

    def buckets(self, sketches_df: DataFrame) -> DataFrame:
        """Return one row of ``doc_id`` and LSH ``bucket`` for each band of a document's ``signature``."""
        bands_df = sketches_df.withColumn(
            "band", explode(sequence(lit(0), lit(self.bands - 1)))
        )
        band_hashes = F.slice(
            "signature", col("band") * self.band_size + 1, self.band_size
        )
        return bands_df.select("doc_id", xxhash64("band", band_hashes).alias("bucket"))

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures match in enough positions that their shingle sets may meet the threshold."""
        return (
            size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
            >= self.least_agreement
        )

    def reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold for two sets that share ``overlap`` items and have ``total_size`` in total."""
        numerator, denominator = self.ratio
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def sets_agree(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        return self.reaches(
            size(array_intersect(left, right)), size(left) + size(right)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and a flat array of each text's sorted, distinct shingle hashes."""
        words = WordBatch(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        ngram_hashes = window_hashes(word_hashes, self.shingle_words)
        shingles_per_text = [
            (
                np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else window_hashes(word_hashes[start:end], end - start)
            )
            for start, end in pairwise(words.offsets.tolist())
        ]
        values = np.concatenate(shingles_per_text)
        rows = offsets_to_row_indices(
            counts_to_offsets([len(shingles) for shingles in shingles_per_text])
        )
        distinct_mask = run_start_mask(values) | run_start_mask(rows)
        return (
            counts_to_offsets(np.bincount(rows[distinct_mask], minlength=len(texts))),
            values[distinct_mask],
        )

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        offsets, shingles = self._sets(texts)
        return to_list_array(offsets, shingles.view(np.int64))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        offsets, shingles = self._sets(texts)
        shingle_counts = np.diff(offsets)
        signatures = self._minima(shingles, offsets[:-1][shingle_counts > 0])
        return to_struct_array(
            n_shingles=shingle_counts,
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            signature=to_list_array(
                counts_to_offsets((shingle_counts > 0) * signatures.shape[1]),
                signatures.ravel(),
            ),
        )

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each universal hash function ``(a * x + b) mod 2^64 div 2^32``."""
        coefficients = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.bands * self.band_size, 2), np.uint64
        )
        min_hashes = np.empty((len(starts), len(coefficients)), np.uint64)
        hashes = np.empty_like(shingles)
        for hash_index, (multiplier, addend) in enumerate(coefficients):
            np.multiply(shingles, multiplier | np.uint64(1), out=hashes)
            hashes += addend
            min_hashes[:, hash_index] = np.minimum.reduceat(hashes, starts)
        return (min_hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
