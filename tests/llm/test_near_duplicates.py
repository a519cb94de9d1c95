"""Tests for MinHash near-deduplication and connected components against brute-force references."""

import random
from itertools import pairwise

import numpy as np
import pytest

from farehouse.llm import near_duplicates
from farehouse.llm.components import connected_components
from farehouse.llm.minhash import MinHash
from farehouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from farehouse.llm.queries import near_duplicate_components
from farehouse.session import create_small_df
from tests.datasets import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_words,
    read_document_texts,
    make_documents_df,
)


def compute_expected_rows(
    texts: dict, shingle_words: int, threshold: str
) -> list[tuple]:
    groups = brute_force.find_near_duplicates(texts, shingle_words, threshold)
    return [
        (doc_id, size, component, doc_id == component)
        for doc_id, (size, component) in sorted(groups.items())
    ]


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return words


def test_query_matches_brute_force(spark, medium_data):
    assert collect_sorted_rows(
        near_duplicate_components(spark, medium_data)
    ) == compute_expected_rows(read_document_texts(medium_data), 3, "0.85")


@pytest.mark.parametrize(("length", "threshold"), [(3, "0.85"), (5, "0.8")])
def test_large_buckets_match_brute_force_without_comparing_all_pairs(
    spark, monkeypatch, length, threshold
):
    rng = random.Random(length)
    base = generate_words(1, 150)
    passage = generate_words(2, 80)
    chain = [generate_words(3, 150)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    cluster = [apply_random_edits(base, rng, rng.randrange(14)) for _ in range(400)]
    variants = [apply_random_edits(words, rng, 2) for words in cluster[:60]]
    shared_prefix_docs = [
        passage + generate_words(seed // 2, rng.randrange(5, 60))
        for seed in range(100, 300)
    ]
    word_lists = [
        *chain,
        *cluster,
        *variants,
        *shared_prefix_docs,
        *[generate_words(4, 30)] * 300,
    ]
    texts = dict(
        zip(rng.sample(range(-500, 5000), len(word_lists)), map(" ".join, word_lists))
    )

    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), MinHash(length, float(threshold))
    )
    assert collect_sorted_rows(groups_df) == compute_expected_rows(
        texts, length, threshold
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_edge_case_texts_and_pair_at_threshold_match_brute_force(spark):
    words = [f"w{i}" for i in range(22)]
    long_doc = generate_words(5, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "One\ttwo",
        "two one",
        "É",
        "é",
        " ".join(words),
        " ".join(words[:19]),
    ]
    texts += [
        " ".join(words[4:]),
        " ".join(long_doc),
        " ".join(long_doc[500:]),
        " ".join(long_doc[:40_000] + generate_words(6, 20_000)),
    ]
    texts = dict(enumerate(texts))
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), MinHash(3, 0.85))
    assert collect_sorted_rows(groups_df) == compute_expected_rows(texts, 3, "0.85")


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [
            (2, "a b"),
            (2, "a b"),
            (5, "A B"),
            (None, "a b"),
            (None, "a b"),
            (7, None),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (2,),
        (7,),
        (8,),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_duplicate_rows_do_not_produce_duplicate_pairs(spark, monkeypatch):
    words = generate_words(8, 100)
    edge_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(*args):
        confirmed_df = original_confirmed(*args)
        edge_counts.append(confirmed_df.count())
        return confirmed_df

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [(1, " ".join(words)), (2, " ".join(words[1:]))] * 20)
    )
    assert (
        collect_sorted_rows(groups_df)
        == [(1, 96, 1, True)] * 20 + [(2, 95, 1, False)] * 20
    )
    assert sum(edge_counts) == 1


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    words = [f"w{i}" for i in range(2000)]
    minhash = MinHash(shingle_words=1)
    texts = [" ".join(words[shift : shift + 1000]) for shift in (0, 111, 333, 1000)]
    base_signature, *shifted_signatures = np.array(
        evaluate_on_texts(spark, minhash.sketch("text")["signature"], texts)
    )
    assert [
        (base_signature == signature).mean() for signature in shifted_signatures
    ] == pytest.approx([0.8, 0.5, 0], abs=0.1)
    assert (1 - 0.8**minhash.band_size) ** minhash.bands <= minhash.miss_rate


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((700, leaf) for leaf in range(400, 1000)),
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    expected = brute_force.find_connected_components(range(1500), edges)
    components_df = connected_components(
        create_small_df(spark, [*edges, *edges[:9], (3, None)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, component) for node, component in expected.items() if node != component
    ]
