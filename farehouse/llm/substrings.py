"""Substring deduplication that doubles the window length at each level.

A window can repeat across documents only if every shorter window inside it does. The search therefore starts
with short windows, keeps the *candidate spans* covered by repeated windows, and searches only those spans for
windows twice as long, until no candidates remain.

Each level has three steps. First, candidate spans are sharded by document, and each shard hash-partitions its
distinct windows into buckets, packed into one row per bucket. Next, each bucket returns two duplicate flags per
window. Finally, the shards use the flags to narrow their candidates. Windows are deduplicated within each shard
before the shuffle, so neither a common passage nor a large group of duplicates causes bucket skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.arrays import (
    get_offsets_and_bytes,
    range_mask,
    counts_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    to_string_array,
    to_struct_array,
)
from farehouse.llm.runtime import map_text_batches, store, sanitize_text
from farehouse.llm.words import WordBatch, combine_hashes, window_hashes
from farehouse.session import materialize_with_metrics, create_small_df

# In natural text, most windows shorter than about half this length repeat, so they would prune few candidates.
MAX_FIRST_LEVEL_LENGTH = 16

SHARD_BYTES = 6 << 20

_IN_ANOTHER_DOCUMENT = np.uint8(1)
_IN_AN_EARLIER_DOCUMENT = np.uint8(2)

_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    longest: float = math.inf,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``; ``text``, without the removed words and their trailing
    whitespace; ``n_words`` and ``n_removed``; ``removed``, the word index ranges, which may overlap; and
    ``longest_repeat``, the window length of the highest level with such a match, or 0. ``longest_repeat``
    distinguishes boilerplate from copied documents; ``longest=window`` skips the levels used only to compute it.

    Windows are matched against the original input. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Rows with a null id are left
    unchanged and do not affect other rows. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    passages = find_repeated_passages(
        texts.filter(col("doc_id").isNotNull()), window, longest, shard_bytes
    )
    repeats_by_doc = passages.groupBy("doc_id", "text_hash").agg(
        sort_array(
            collect_list(when(col("length") == window, struct("start", "end")))
        ).alias("removed"),
        F.max("length").alias("longest_repeat"),
    )
    annotated = texts.join(repeats_by_doc, ["doc_id", "text_hash"], "left").fillna(
        {"longest_repeat": 0}
    )
    annotated = annotated.withColumn("removed", coalesce("removed", array()))
    deduplicated = map_text_batches(
        _remove_spans,
        "text string, n_words long, n_removed long",
        "text",
        col("removed"),
    )
    return annotated.withColumn("cut", deduplicated).select(
        "doc_id", "cut.*", "removed", "longest_repeat"
    )


def find_repeated_passages(
    texts: DataFrame, window: int, longest: float, shard_bytes: int
) -> DataFrame:
    """Find the word ranges covered by windows seen in an earlier document, for each level with ``length >= window``."""
    if not 1 <= window <= longest:
        raise ValueError("window must be at least 1 and at most longest")
    spark = texts.sparkSession
    candidates = texts.withColumn("start", lit(0).cast("long"))
    candidate_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    passages = [create_small_df(spark, [], f"{_SPAN_SCHEMA}, length long")]
    for length, next_length in takewhile(
        lambda pair: pair[0] <= longest, pairwise(level_lengths(window))
    ):
        if not candidate_bytes:
            break
        num_shards = max(
            math.ceil(candidate_bytes / shard_bytes),
            spark.sparkContext.defaultParallelism,
        )
        spans = _Level(length, next_length, num_shards, decides=length >= window).run(
            candidates
        )
        spans, metrics = materialize_with_metrics(
            spans, store, size=F.sum(octet_length("text"))
        )
        candidates = spans.filter(col("text").isNotNull()).drop("end")
        candidate_bytes = metrics["size"]
        passages.append(
            spans.filter(col("text").isNull())
            .drop("text")
            .withColumn("length", lit(length))
        )
    return reduce(DataFrame.unionByName, passages)


def level_lengths(window: int) -> Iterator[int]:
    """Yield window lengths that double, up to rounding, and include ``window``: 13, 25, 50, 100, ... for 50."""
    halvings = max(0, math.ceil(math.log2(window / MAX_FIRST_LEVEL_LENGTH)))
    return (math.ceil(window * 2**step) for step in count(-halvings))


class _Groups(NamedTuple):
    """The result of grouping elements by key.

    ``members`` holds one representative index per group, in key order, and ``first_owner`` holds each group's
    minimum owner id. ``group_of`` and ``flags`` hold each element's group index and duplicate flags.
    """

    members: np.ndarray
    group_of: np.ndarray
    first_owner: np.ndarray
    flags: np.ndarray


def _group_by_key(keys: np.ndarray, owners: np.ndarray) -> _Groups:
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    group_starts = np.flatnonzero(is_first)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    ordered_owners = owners[order]
    min_owner = np.minimum.reduceat(ordered_owners, group_starts)
    max_owner = np.maximum.reduceat(ordered_owners, group_starts)
    flags = (min_owner != max_owner)[group_ids] * _IN_ANOTHER_DOCUMENT | (
        min_owner[group_ids] < owners
    ) * _IN_AN_EARLIER_DOCUMENT
    return _Groups(order[group_starts], group_ids, min_owner, flags)


class _Windows:
    """All windows of a given length in a shard.

    The hashes of each window's two halves are combined into a partitioning hash (``addresses``) and a
    fingerprint (``names``).
    """

    def __init__(self, candidates: pa.Table, length: int):
        self.words = WordBatch(candidates["text"].combine_chunks())
        self.starts = self.words.window_starts(length)
        half_hashes = window_hashes(self.words.hashes(), length - length // 2)
        left = half_hashes[self.starts]
        right = half_hashes[self.starts + length // 2]
        self.addresses = combine_hashes(left, right)
        self.names = combine_hashes(right, ~left)
        self.groups = _group_by_key(
            self.addresses,
            candidates["doc_id"].to_numpy()[self.words.rows[self.starts]],
        )


@dataclass(frozen=True)
class _Level:
    """A search for repeated windows of one length.

    A pruning-only level tolerates rare false positives and needs no document ids, so it shuffles a quarter of the
    bytes per window. A level with ``decides`` set compares 64-bit fingerprints within buckets of about a million
    windows, for a false positive rate of one window in 10^13 regardless of corpus size.
    """

    length: int
    next_length: int
    shards: int
    decides: bool

    def run(self, candidates: DataFrame) -> DataFrame:
        """Return the next level's candidate spans, plus the ranges seen in an earlier document (with null ``text``)."""
        sharded = candidates.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(self.shards))
        )
        by_shard = sharded.toDF(*sharded.columns).groupBy("shard")
        requests = by_shard.applyInArrow(
            lambda table: self._ask(table), "shard long, bucket long, windows binary"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            lambda table: self._answer(table), "shard long, bucket long, flags binary"
        )
        cogrouped = sharded.groupBy("shard").cogroup(responses.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda table, flags: self._narrow(table, flags),
            f"{_SPAN_SCHEMA}, text string",
        )

    @property
    def _record(self) -> np.dtype:
        return np.dtype(
            [("name", "<u8"), ("owner", "<i8")] if self.decides else [("name", "<u4")]
        )

    def _ask(self, candidates: pa.Table) -> pa.Table:
        windows = _Windows(candidates, self.length)
        distinct_indices = windows.groups.members
        records = np.empty(len(distinct_indices), self._record)
        records["name"] = windows.names[distinct_indices]
        if self.decides:
            records["owner"] = windows.groups.first_owner
        buckets = (windows.addresses[distinct_indices] >> np.uint64(32)).astype(
            np.int64
        ) * self.shards >> 32
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        packed = [
            records[start:end].tobytes()
            for start, end in pairwise([*bucket_starts, len(records)])
        ]
        shard_ids = np.full(len(bucket_starts), candidates["shard"][0].as_py())
        return pa.table(
            {
                "shard": shard_ids,
                "bucket": buckets[bucket_starts],
                "windows": pa.array(packed, pa.binary()),
            }
        )

    def _answer(self, requests: pa.Table) -> pa.Table:
        byte_offsets, data = get_offsets_and_bytes(requests["windows"].combine_chunks())
        records = data.view(self._record)
        offsets = byte_offsets // self._record.itemsize
        # Each document belongs to one shard, so a match in another shard is a match in another document.
        flags = _group_by_key(
            records["name"],
            records["owner"] if self.decides else offsets_to_row_indices(offsets),
        ).flags
        packed = pa.array(
            [flags[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )
        return requests.select(["shard", "bucket"]).append_column("flags", packed)

    def _narrow(self, candidates: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Windows(candidates, self.length)
        remote_flags = np.frombuffer(
            b"".join(responses.sort_by("bucket")["flags"].to_pylist()), np.uint8
        )
        flags = windows.groups.flags | remote_flags[windows.groups.group_of]
        words = windows.words

        starts, ends = self._ranges(
            words, windows.starts[flags & _IN_ANOTHER_DOCUMENT > 0]
        )
        long_enough = ends - starts >= self.next_length
        starts, ends = starts[long_enough], ends[long_enough]
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[starts], words.ends[ends - 1])
        ]
        spans = [_to_document_spans(candidates, words, starts, ends, texts)]
        if self.decides:
            starts, ends = self._ranges(
                words, windows.starts[flags & _IN_AN_EARLIER_DOCUMENT > 0]
            )
            spans.append(
                _to_document_spans(
                    candidates, words, starts, ends, [None] * len(starts)
                )
            )
        return pa.concat_tables(spans)

    def _ranges(
        self, words: WordBatch, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of consecutive windows into word ranges."""
        is_first = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
            words.rows[starts]
        )
        return starts[is_first], starts[np.roll(is_first, -1)] + self.length


def _to_document_spans(
    candidates: pa.Table,
    words: WordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: list,
) -> pa.Table:
    """Convert shard-relative word ranges to document-relative spans."""
    rows = words.rows[starts]
    shift = candidates["start"].to_numpy()[rows] - words.offsets[rows]
    key_columns = {
        name: candidates[name].take(rows) for name in ("doc_id", "text_hash")
    }
    return pa.table(
        key_columns
        | {
            "start": starts + shift,
            "end": ends + shift,
            "text": pa.array(texts, pa.string()),
        }
    )


def _remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    doc_offsets = np.repeat(words.offsets[:-1], ranges.value_lengths().to_numpy())
    starts, ends = (
        doc_offsets + field.to_numpy() for field in ranges.flatten().flatten()
    )
    removed = np.flatnonzero(range_mask(len(words), starts, ends))
    rows = words.rows[removed]
    byte_starts = words.starts[removed]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed + 1], words.bounds[rows + 1]
    )
    output_offsets = words.bounds - counts_to_offsets(
        np.bincount(rows, byte_ends - byte_starts, len(texts))
    )
    return to_struct_array(
        text=to_string_array(
            output_offsets,
            words.data[~range_mask(len(words.data), byte_starts, byte_ends)],
        ),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(rows, minlength=len(texts)),
    )
