"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from itertools import islice

import pytest

from farehouse.llm.queries import repeated_passage_removal
from farehouse.llm.substrings import level_lengths, remove_repeated_passages
from tests.datasets import collect_sorted_rows
from tests.llm.brute_force import remove_duplicate_spans, words_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    sha256,
    read_document_texts,
    make_documents_df,
)


def test_query_matches_brute_force(spark, small_data):
    texts = read_document_texts(small_data)
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in remove_duplicate_spans(texts, 50).items()
    ]
    assert (
        collect_sorted_rows(
            repeated_passage_removal(spark, small_data).drop("longest_repeat")
        )
        == expected
    )
    assert any(num_removed for _, _, num_removed, _ in expected)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_removal_of_overlapping_passages_matches_brute_force(spark, window):
    rng = random.Random(window)
    source_words = generate_words(0, 400)

    def sample_passage() -> list[str]:
        start = rng.randrange(350)
        return source_words[
            start : start + rng.choice([1, 12, 13, 25, 49, 50, 51, 120])
        ] + generate_words(rng.random(), 1)

    texts = {
        doc_id
        - 20: " ".join(sum((sample_passage() for _ in range(rng.randrange(5))), []))
        for doc_id in range(60)
    }
    texts |= {doc_id: " ".join(source_words[:70]) for doc_id in range(100, 140)} | dict(
        enumerate(EDGE_CASE_TEXTS * 2, 200)
    )
    texts |= {
        300: "la " * 200,
        301: "la " * 49,
        302: "la " * 60,
        2**62: " ".join(generate_words(1, 100_000) + source_words),
    }
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, longest=window, shard_bytes=30_000
    )
    assert {
        doc_id: words_of(text)
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    } == remove_duplicate_spans(texts, window)


def test_preserves_whitespace_and_handles_duplicate_rows_and_null_ids(spark):
    first_row = (1, "a b c d e f g h i")
    rows = [
        first_row,
        first_row,
        (2, "x\n\na  b\tc\ny z\n"),
        (2, "é a b"),
        (3, first_row[1]),
        (None, first_row[1]),
        (4, None),
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), window=2)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "longest_repeat"
    ) == [
        (None, first_row[1], 9, 0, 0),
        (*first_row, 9, 0, 0),
        (*first_row, 9, 0, 0),
        (2, "x\n\ny z\n", 6, 3, 2),
        (2, "é ", 3, 2, 2),
        (3, "", 9, 9, 8),
        (4, "", 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_level_lengths_double_and_include_window_size():
    assert list(islice(level_lengths(50), 5)) == [13, 25, 50, 100, 200]
    assert all(window in islice(level_lengths(window), 10) for window in range(1, 600))
