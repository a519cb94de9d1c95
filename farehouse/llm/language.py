"""Language identification for texts that may mix languages.

The scripts of a word's letters narrow down its candidate languages. Hashed character n-grams then score the word
for each candidate, and Viterbi decoding labels spans of words, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.llm.arrays import (
    get_offsets_and_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    to_struct_array,
)
from farehouse.llm.runtime import map_text_batches, sanitize_text
from farehouse.llm.scripts import SCRIPT_COUNT, get_script_ids
from farehouse.llm.viterbi import decode_spans
from farehouse.llm.words import WordBatch, combine_hashes

UNDETERMINED = "und"

# Limit the number of languages because the model takes 256 kB per language and is shipped to every task.
MAX_LANGUAGES = 500

NGRAM_LENGTHS = range(1, 5)
SLOT_BITS = 16
_SLOTS = 1 << SLOT_BITS

# Smoothing: the probability mass reserved for n-grams missing from a language's training data.
UNSEEN_SHARE = 0.01

# A language counts as using a script if at least this fraction of its letters belong to that script.
MIN_SCRIPT_SHARE = 0.02

# Maximum penalty per word for a candidate language, in nats, so a single name or loanword cannot start a new span.
MAX_WORD_EVIDENCE = 6.0
_LOG_ZERO = -1e4

# Divided by the number of languages to get the bytes of text per slice.
_LATTICE_BYTES = 32 << 20

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


class _WordCharacters:
    """Lowercased code points of distinct words in a flat array. Non-letters and the padding around words are zero."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
        characters = np.frombuffer(
            get_offsets_and_bytes(padded)[1].tobytes().decode().encode("utf-32-le"),
            "<U1",
        )
        self.offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
        self.is_letter = np.char.isalpha(characters)
        self.points = characters.view("<u4") * self.is_letter

    def ngram_slots(self) -> Iterator[np.ndarray]:
        """Yield the hash slot of the n-gram at each position, one array per n-gram length.

        N-grams that contain no letter or extend past the padded word get the sentinel ``_SLOTS``.
        """
        word_ids = offsets_to_row_indices(self.offsets)
        hashes = np.zeros(len(self.points), np.uint64)
        has_letter = False
        for length in NGRAM_LENGTHS:
            last = np.minimum(np.arange(len(word_ids)) + length - 1, len(word_ids) - 1)
            hashes = combine_hashes(hashes + np.uint64(1), self.points[last])
            has_letter = has_letter | self.is_letter[last]
            in_bounds = np.arange(len(word_ids)) + length <= self.offsets[word_ids + 1]
            yield np.where(
                has_letter & in_bounds,
                (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32),
                _SLOTS,
            )

    def script_slots(self) -> np.ndarray:
        """Return the script id at each position, or ``SCRIPT_COUNT`` for non-letters."""
        return np.where(self.is_letter, get_script_ids(self.points), SCRIPT_COUNT)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram slot and usage flags per script, with one column per language.

    Both tables end in a row of zeros, so sentinel slots do not affect the score.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return a struct column with the text's dominant ``lang``, its ``score`` and its ``spans``.

        Each span has ``start`` and ``end`` offsets in code points, and a ``lang``. The dominant language is the one
        whose spans contain the most letters, with ties broken by name. The score is its fraction of all letters,
        with each span weighted by its label confidence. Null texts and texts without letters get ``und``, score 0
        and no spans, as do all texts if the model has no languages.
        """
        slice_bytes = _LATTICE_BYTES // max(len(self.languages), 4)
        return map_text_batches(
            lambda texts: self._identify(texts, switch_penalty),
            _RESULT_SCHEMA,
            text,
            slice_bytes=slice_bytes,
        )

    def _identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = WordBatch(texts)
        vocab, vocab_ids = words.vocabulary()
        scores, letter_counts = self._score_words(_WordCharacters(vocab))
        scored_indices = np.flatnonzero(letter_counts[vocab_ids] * len(self.languages))
        scores = scores.take(vocab_ids[scored_indices], axis=0)
        letter_counts = letter_counts[vocab_ids[scored_indices]]
        starts, ends, labels = decode_spans(
            scores, np.searchsorted(scored_indices, words.offsets), switch_penalty
        )

        rows = words.rows[scored_indices[starts]]
        span_scores = np.add.reduceat(scores, starts, dtype=float)
        confidence = 1 / np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        span_letter_counts = np.add.reduceat(letter_counts, starts, dtype=float)
        lang_letter_counts, weighted_counts = np.zeros((2, len(texts), scores.shape[1]))
        np.add.at(lang_letter_counts, (rows, labels), span_letter_counts)
        np.add.at(weighted_counts, (rows, labels), span_letter_counts * confidence)
        best_labels = lang_letter_counts.argmax(axis=1)
        total_letters = lang_letter_counts.sum(axis=1)

        label_names = pa.array([*self.languages, UNDETERMINED])
        span_starts = words.starts[scored_indices[starts]]
        span_ends = words.ends[scored_indices[ends - 1]]
        span_starts, span_ends = _to_code_point_offsets(
            words, rows, span_starts, span_ends
        )
        spans = to_struct_array(
            start=span_starts, end=span_ends, lang=label_names.take(labels)
        )
        return to_struct_array(
            lang=label_names.take(
                np.where(total_letters > 0, best_labels, len(self.languages))
            ),
            score=weighted_counts[np.arange(len(texts)), best_labels]
            / np.maximum(total_letters, 1),
            spans=to_list_array(
                np.searchsorted(rows, np.arange(len(texts) + 1)), spans
            ),
        )

    def _score_words(
        self, characters: _WordCharacters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per language, relative to the best candidate, and its letter count.

        The candidates are the languages whose scripts cover the most letters of the word.
        """
        script_coverage = characters.per_word(
            self.written_in.take(characters.script_slots(), axis=0)
        )
        is_candidate = script_coverage == script_coverage.max(axis=1, keepdims=True)
        position_scores = sum(
            self.log_probabilities.take(slots, axis=0)
            for slots in characters.ngram_slots()
        )
        scores = np.where(
            is_candidate,
            characters.per_word(position_scores) / len(NGRAM_LENGTHS),
            -np.inf,
        )
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        return np.where(is_candidate, scores, _LOG_ZERO).astype(
            np.float32
        ), characters.per_word(characters.is_letter)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams and scripts in ``text`` for each ``lang``.

    Rows with a null ``lang`` and texts without letters are ignored; duplicate rows are counted each time. Each task
    emits one pre-aggregated count table per language, so a dominant language does not cause skew.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams_and_scripts, "lang string, slot long, times long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "slot")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((_SLOTS + SCRIPT_COUNT, max(len(languages), 1)))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["slot"].to_numpy(), lang_indices] = totals["times"].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1) for part in np.split(counts, [_SLOTS])
    )
    tables = (
        np.log((1 - UNSEEN_SHARE) * ngram_freqs + UNSEEN_SHARE / _SLOTS),
        script_freqs >= MIN_SCRIPT_SHARE,
    )
    return LanguageModel(
        tuple(languages),
        *(np.pad(table, ((0, 1), (0, 0))).astype(np.float32) for table in tables),
    )


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per language in one partition. Script slots come after the n-gram slots."""
    counts_by_lang = defaultdict(lambda: np.zeros(_SLOTS + SCRIPT_COUNT))
    for batch in batches:
        languages, texts = batch.columns
        for language in languages.unique():
            vocab, vocab_ids = WordBatch(
                texts.filter(pc.equal(languages, language))
            ).vocabulary()
            characters = _WordCharacters(vocab)
            counts = counts_by_lang[language.as_py()]
            weights = np.repeat(
                np.bincount(vocab_ids, minlength=len(vocab)),
                np.diff(characters.offsets),
            )
            for slots in characters.ngram_slots():
                counts[:_SLOTS] += np.bincount(slots, weights, _SLOTS + 1)[:-1]
            counts[_SLOTS:] += np.bincount(
                characters.script_slots(), weights, SCRIPT_COUNT + 1
            )[:-1]
    for language, counts in counts_by_lang.items():
        slots = np.flatnonzero(counts)
        lang_column = pa.repeat(language, len(slots))
        yield pa.record_batch(
            {
                "lang": lang_column,
                "slot": slots,
                "times": counts[slots].astype(np.int64),
            }
        )


def _to_code_point_offsets(
    words: WordBatch, rows: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets within the batch to code point offsets within each text."""
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts, *char_offsets = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (words.bounds[rows], *byte_offsets)
    )
    return [offsets - text_starts for offsets in char_offsets]
