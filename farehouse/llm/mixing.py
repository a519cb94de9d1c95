"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count without exceeding ``max_copies`` per document,
the mix uses those with the lowest KL divergence from sampling every document once. They have the form

    rate = min(max_copies, exp(source multiplier * document size)),

and the multipliers minimise a convex dual whose gradient is each source's expected word count minus its target.
Each Newton iteration is one aggregation over the *strata* (or cells): document counts grouped by source and size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.runtime import store
from farehouse.llm.words import word_count
from farehouse.operators.ranking import with_row_numbers
from farehouse.session import materialize_with_metrics, create_small_df

# Limit the number of sources because the application collects and broadcasts a few values for each one.
MAX_SOURCES = 1_000_000

MAX_ITERATIONS = 100

# Within a stratum, copies are allocated in slices of about this many documents, each rounded independently.
ROWS_PER_SLICE = 256

# A multiplier low enough that every sampling rate underflows to zero.
_NOTHING = -1000.0


@dataclass(frozen=True)
class Mixture:
    """Target composition of a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, the weights are
    assigned cyclically to the sources in code point order, nulls last. The total target is ``volume`` times
    the word count of the corpus.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(f"not a possible mixture: {self}")

    def targets(self, sources: Sequence[str | None], sizes: np.ndarray) -> np.ndarray:
        """Return each source's target word count, redistributing any excess over the ``max_copies`` cap by weight."""
        if isinstance(self.weights, Mapping):
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        else:
            weights = np.array(list(islice(cycle(self.weights), len(sources))), float)
        limits = self.max_copies * sizes.astype(float)
        is_capped = np.zeros(len(sources), bool)
        while True:
            remaining_words = self.volume * sizes.sum() - limits[is_capped].sum()
            uncapped_weight = weights[~is_capped].sum()
            targets = np.where(
                is_capped, limits, remaining_words * weights / (uncapped_weight or 1)
            )
            if not (targets > limits).any():
                return targets
            is_capped |= targets > limits


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the document's
    sampling ``rate``, and ``copies``. The copy count is the rate rounded down or up, and deviates further only when
    needed to offset the rounding error of a longer document. A source misses its target by less than its longest
    document plus half a document per slice, and usually by far less. The plan is deterministic.

    A null source is treated as a separate source. Null, empty or blank texts have size 0 and no copies. Duplicate
    rows and rows with a null id count as regular documents. Other columns are ignored.
    """
    return _build_plan(docs, mixture).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, preserving all columns. Copies keep their original id.

    Rows with the same id, source and text are indistinguishable, so their copies are split as evenly as possible.
    """
    copy_counts_df = (
        _build_plan(docs, mixture)
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"), count("*").alias("alike"))
    )
    has_remainder = expr("copies % alike > 0")
    copy_counts_df, metrics = materialize_with_metrics(
        copy_counts_df.filter("copies > 0"), store, remainders=count_if(has_remainder)
    )

    rows_df = docs.select(_row_identity(), struct("*").alias("row")).join(
        copy_counts_df, "identity"
    )
    allocated_df = rows_df.filter(~has_remainder).select(
        "row", expr("copies DIV alike AS copies")
    )
    if metrics["remainders"]:
        allocated_df = allocated_df.union(
            _distribute_copies_round_robin(rows_df.filter(has_remainder))
        )
    return allocated_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _row_identity() -> Column:
    content_hash = xxhash64("source", "text", col("source").isNull())
    return struct("doc_id", content_hash.alias("content")).alias("identity")


def _distribute_copies_round_robin(df: DataFrame) -> DataFrame:
    """Distribute ``copies`` round-robin across rows with the same identity.

    Rows are numbered in ranges, so this scales to any number of duplicates.
    """
    indexed_df = store(df.withColumn("place", monotonically_increasing_id()))
    numbered_df = with_row_numbers(indexed_df, ["identity", "place"], "turn")
    return numbered_df.select(
        "row", expr("(copies + turn % alike) DIV alike AS copies")
    )


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes_df = store(
        docs.select(
            "doc_id",
            col("source").cast("string"),
            word_count("text").alias("size"),
            _row_identity(),
        )
    )
    rates_df = _solve_sampling_rates(
        store(doc_sizes_df.groupBy("source", "size").agg(count("*").alias("members"))),
        mixture,
    )
    quotas_df = rates_df.groupBy("source").applyInArrow(
        lambda strata: _with_quotas(strata, mixture.max_copies),
        f"{rates_df.schema.toDDL()}, quota long",
    )
    return _allocate_copies(doc_sizes_df, quotas_df)


def _solve_sampling_rates(strata_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``source_size``, ``target`` and the sampling ``rate`` that solves the dual to each stratum.

    Sources are disjoint, so the Hessian is diagonal. If a Newton step leaves the interval that brackets
    a multiplier, the solver falls back to bisection.
    """
    sources, sizes = _source_sizes(strata_df)
    targets = mixture.targets(sources, sizes)
    max_multiplier = math.log(mixture.max_copies)
    multipliers = np.select(
        [targets >= mixture.max_copies * sizes, targets == 0],
        [max_multiplier, _NOTHING],
        0.0,
    )
    with np.errstate(all="ignore"):
        low, high = np.minimum(0, np.log(targets / sizes)), np.maximum(
            0, np.log(targets / sizes)
        )

    for _ in range(MAX_ITERATIONS):
        rows = zip(
            range(len(sources)),
            sources,
            sizes.tolist(),
            targets.tolist(),
            multipliers.tolist(),
        )
        schema = "place long, name string, source_size long, target double, multiplier double"
        rates_df = strata_df.join(
            broadcast(create_small_df(strata_df.sparkSession, rows, schema)),
            expr("source <=> name"),
        )
        rate = least(exp(col("multiplier") * col("size")), lit(mixture.max_copies))
        rates_df = rates_df.withColumn(
            "rate", when(col("size") > 0, rate).otherwise(0.0)
        )

        word_totals, derivatives = _compute_word_totals_and_derivatives(
            rates_df, mixture.max_copies
        )
        unconverged = np.abs(word_totals - targets) > np.maximum(0.1, 1e-12 * targets)
        if not unconverged.any():
            return rates_df.drop("place", "name", "multiplier")
        low = np.where(word_totals < targets, multipliers, low)
        high = np.where(word_totals > targets, multipliers, high)
        with np.errstate(all="ignore"):
            updated = (
                multipliers + np.log(targets / word_totals) * word_totals / derivatives
            )
            updated = np.where(
                (low < updated) & (updated < high), updated, (low + high) / 2
            )
        multipliers = np.where(unconverged, updated, multipliers)
    raise ArithmeticError(f"the rates did not settle in {MAX_ITERATIONS} iterations")


def _source_sizes(strata_df: DataFrame) -> tuple[list[str | None], np.ndarray]:
    """Return the sources in code point order, nulls last, and their total word counts."""
    totals = (
        strata_df.groupBy("source")
        .agg(expr("sum(size * members)"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [source for source, _ in totals], np.array(
        [size for _, size in totals], np.int64
    )


def _compute_word_totals_and_derivatives(
    rates_df: DataFrame, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's expected word count and its derivative with respect to the multiplier."""
    expected_words = col("rate") * col("members") * col("size")
    derivative = when(col("rate") < max_copies, expected_words * col("size")).otherwise(
        0.0
    )
    totals = (
        rates_df.groupBy("place")
        .agg(F.sum(expected_words).alias("words"), F.sum(derivative).alias("slope"))
        .toArrow()
    )
    totals = totals.sort_by("place")
    return totals["words"].to_numpy(), totals["slope"].to_numpy()


def _with_quotas(strata: pa.Table, max_copies: int) -> pa.Table:
    """Add an integer copy ``quota`` to each stratum of one source, carrying rounding error to shorter documents.

    A source of ``n`` words has at most ``sqrt(2n)`` distinct document sizes, so even the largest has few strata.
    """
    strata = strata.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        strata[name].to_numpy() for name in ("size", "members", "rate")
    )
    # The three columns hold the copy counts with every rate rounded down, unrounded and rounded up.
    copies = (
        np.stack([np.floor(rates), rates, np.ceil(rates)], axis=1) * doc_counts[:, None]
    )
    word_totals = copies * sizes[:, None]
    suffix_sums = word_totals.sum(axis=0) - np.cumsum(word_totals, axis=0)

    remaining_target = strata["target"][0].as_py()
    quotas = []
    for size, limit, (floor_copies, _, ceil_copies), suffix_sum in zip(
        sizes, max_copies * doc_counts, copies, suffix_sums
    ):
        max_quota, ideal_quota, min_quota = np.round(
            (remaining_target - suffix_sum) / max(size, 1), 4
        )
        ideal_quota = min(max(ideal_quota, floor_copies), ceil_copies)
        # Pick the candidate whose residual is closest to the range that the shorter documents can cover.
        # Candidates are listed in order of preference, which breaks ties.
        candidates = np.clip(
            np.rint(
                [
                    ideal_quota,
                    math.floor(ideal_quota),
                    math.ceil(ideal_quota),
                    min_quota,
                    max_quota,
                ]
            ),
            0,
            limit,
        )
        residuals = remaining_target - size * candidates
        quotas.append(
            int(
                candidates[
                    np.abs(
                        residuals - np.clip(residuals, suffix_sum[0], suffix_sum[-1])
                    ).argmin()
                ]
            )
        )
        remaining_target -= quotas[-1] * size
    return strata.append_column("quota", pa.array(quotas, pa.int64()))


def _allocate_copies(doc_sizes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Distribute each stratum's quota evenly over its documents in hash order. Large strata are salted into slices."""
    strata_df = quotas_df.withColumnsRenamed(
        {"source": "cell_source", "size": "cell_size"}
    )
    members_df = doc_sizes_df.join(
        strata_df, expr("source <=> cell_source AND size = cell_size")
    )
    members_df = members_df.withColumn(
        "slice", pmod(F.hash("identity"), ceil(col("members") / ROWS_PER_SLICE))
    )
    slice_window = Window.partitionBy("source", "size", "slice").orderBy(
        xxhash64("identity"), "identity"
    )
    row_number = F.row_number().over(slice_window)
    copies_per_doc = col("quota") / col("members")
    running_total, previous_total = (
        floor(copies_per_doc * (col("turn") - lag) + 0.5) for lag in (0, 1)
    )
    return members_df.withColumn("turn", row_number).withColumn(
        "copies", running_total - previous_total
    )
