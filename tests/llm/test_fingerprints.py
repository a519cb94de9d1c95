"""Test the multiset hash's algebraic properties and compare its similarity estimates with exact Jaccard similarity."""

import random

import pytest
from pyspark.sql.functions import array, concat_ws, lit

from farehouse.llm.fingerprints import (
    LANES,
    as_hex,
    aggregate_fingerprints,
    subtract_fingerprint,
    fingerprint,
    add_fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_words,
    make_documents_df,
)

PARAGRAPHS = [" ".join(generate_words(seed, 20)) for seed in range(200)]
TEXT = "\n".join(PARAGRAPHS[:100])


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    equivalent_texts = [
        ["a\nb\nb", "b\n\na\r\nb\n"],
        [None, "", "\n"],
        ["a\nb"],
        ["ab"],
        ["a b"],
        ["A\nb"],
        ["a\n" * 65_536],
    ]
    fingerprints = iter(
        evaluate_on_texts(spark, as_hex(fingerprint("text")), sum(equivalent_texts, []))
    )
    groups = [{next(fingerprints) for _ in group} for group in equivalent_texts]
    assert all(len(group) == 1 for group in groups) and len(set.union(*groups)) == len(
        equivalent_texts
    )
    assert groups[1] == {"0" * 8 * LANES}


def test_incremental_updates_match_full_recomputation(spark):
    texts = [*EDGE_CASE_TEXTS, TEXT, PARAGRAPHS[3], "\n".join(map(str, range(20_000)))]
    base = fingerprint(lit(TEXT))
    delta = fingerprint("text")
    combined = fingerprint(concat_ws("\n", lit(TEXT), "text"))
    invariants = array(
        add_fingerprint(base, delta) == combined,
        subtract_fingerprint(combined, delta) == base,
        update_fingerprint(base, lit(TEXT), "text") == delta,
    )
    assert evaluate_on_texts(spark, invariants, texts) == [[True] * 3] * len(texts)


def test_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = [0, 10, 33, 60, 100]
    texts = [
        "\n".join(random.Random(0).sample(PARAGRAPHS[shift : shift + 100], 100))
        for shift in shifts
    ]
    similarities = evaluate_on_texts(
        spark,
        estimate_similarity(fingerprint("text"), fingerprint(lit(TEXT))),
        [*texts, None],
    )
    assert similarities[:-1] == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.15
    )
    assert (similarities[0], similarities[-1]) == (1, 0) and min(similarities) >= 0
    assert evaluate_on_texts(
        spark, estimate_similarity(fingerprint("text"), fingerprint(lit(""))), [None]
    ) == [1]


def test_aggregate_fingerprint_matches_concatenated_text(spark):
    rows = [("x", "a\nb"), ("x", "a\nb"), ("x", None), (None, "b\nb\na"), (None, "a")]
    docs = make_documents_df(spark, rows, "value string, text string")
    (expected,) = evaluate_on_texts(spark, fingerprint("text"), ["a\na\nb\nb"])
    assert collect_sorted_rows(aggregate_fingerprints(docs, "value")) == [
        (None, expected),
        ("x", expected),
    ]
    assert aggregate_fingerprints(docs.limit(0), "value").isEmpty()
