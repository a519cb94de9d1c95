"""Word splitting and sliding-window hashing for batches of texts.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from farehouse.llm.arrays import (
    get_offsets_and_bytes,
    to_object_array,
    counts_to_offsets,
    offsets_to_row_indices,
    to_string_array,
)

# Odd multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the concatenated text bytes and ``bounds`` the text boundaries. ``starts`` and ``ends`` are each
    word's byte offsets. ``offsets`` holds the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        self.bounds, self.data = get_offsets_and_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's dictionary index, so a word is processed once per batch."""
        encoded = to_string_array(
            counts_to_offsets(self.ends - self.starts), self.data[self._inside]
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words, indices = self.vocabulary()
        return hash_strings(distinct_words)[indices]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        window_end_rows = self.rows[window_size - 1 :]
        return np.flatnonzero(self.rows[: len(window_end_rows)] == window_end_rows)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _STEP + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MIX
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by repeated doubling. The high bits are the best mixed."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes
