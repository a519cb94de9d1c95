"""Tests for encoding and decoding against the tokenizers library, and BPE merges against a naive reference."""

import json
import os
import random
import string
import unicodedata
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import from_json

from farehouse.llm.arrays import counts_to_offsets
from farehouse.llm.merges import Merges
from farehouse.llm.queries import token_digests
from farehouse.llm.tokenizer import Tokenizer
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    sha256,
    read_document_texts,
)
from tests.running import get_query_plan

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def run_reference_tokenizer(name: str, texts) -> list[tuple[list[int], str]]:
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(
        zip(ids, reference_tokenizer.decode_batch(ids, skip_special_tokens=False))
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(7)
    fragments = [*"aeinst AZ'019.!<|>\n\t 　\x1f̧́ßΣİǅ²½漢😀‍﻿하", "'ll", "'S", "ing"]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(1500)
    ]
    long_word = "".join(rng.choices(string.ascii_lowercase, k=50_000))
    return texts + ["a" * 10_001, "!" * 999, long_word, "so long " * 50_000]


def test_query_matches_reference_tokenizer(spark, small_data):
    texts = dict(sorted(read_document_texts(small_data).items()))
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
        for doc_id, (ids, decoded) in zip(
            texts, run_reference_tokenizer(WORD_FILE, texts.values())
        )
    ]
    assert collect_sorted_rows(token_digests(spark, small_data)) == expected


def test_text_is_encoded_once_when_multiple_columns_use_token_ids(spark, small_data):
    argument_lines = [
        line
        for line in get_query_plan(token_digests(spark, small_data)).splitlines()
        if line.startswith("Arguments")
    ]
    assert "".join(argument_lines).count("text#") == 1


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = make_edge_case_texts()
    results = evaluate_on_texts(spark, tokenizer.round_trip("text"), texts)
    assert [(row["ids"], row["decoded"]) for row in results] == run_reference_tokenizer(
        name, texts
    )
    if name == BYTE_FILE:
        assert [row["decoded"] for row in results] == [text or "" for text in texts]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_code_points_and_combining_mark_orders_match_reference_tokenizer(spark, name):
    characters = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        )
    ]
    texts = [
        " ".join(f"a{char}1" for char in characters[start : start + 8])
        for start in range(0, len(characters), 8)
    ]
    texts += [
        f"a\u0301{mark} a{mark}\u0323 a{mark}\u0334"
        for mark in filter(unicodedata.combining, characters)
    ]
    results = evaluate_on_texts(
        spark, Tokenizer.from_file(get_tokenizer_path(name)).encode("text"), texts
    )
    assert [
        text
        for text, ids, (expected_ids, _) in zip(
            texts, results, run_reference_tokenizer(name, texts)
        )
        if ids != expected_ids
    ] == []


def test_decode_handles_null_unknown_and_incomplete_ids(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_FILE))
    ids = from_json("text", "array<int>")
    assert evaluate_on_texts(
        spark, tokenizer.decode(ids), [None, "[64, null, -1, 99999, 65]", "[127]"]
    ) == ["", "ab", "�"]
    assert evaluate_on_texts(
        spark, tokenizer.round_trip("text", packed=True).ids, [None, "a a"]
    ) == [b"", b"@\0\0\0\1\1\0\0"]
    assert evaluate_on_texts(spark, tokenizer.encode("text"), []) == []


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "decoder"])
def test_unsupported_step_raises_value_error(step):
    with pytest.raises(ValueError, match="unsupported"):
        Tokenizer(
            json.loads(get_tokenizer_path(WORD_FILE).read_text("utf-8"))
            | {step: {"type": "Metaspace"}}
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(),
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=90), max_size=6),
)
def test_speculative_merging_matches_rank_order_bpe_for_random_rules(seed, words):
    rng, merge_rules = random.Random(seed), {}
    for _ in range(20):
        merge_rules.setdefault(
            tuple(int(rng.random() ** 2 * (3 + len(merge_rules))) for _ in "lr"),
            3 + len(merge_rules),
        )
    words = [
        *words,
        rng.choices(range(3), k=100),
        *(rng.choices(range(3), k=4) for _ in range(20)),
    ]

    def merge_by_rank(tokens: list[int]) -> list[int]:
        while candidates := [
            (merge_rules[pair], position)
            for position, pair in enumerate(pairwise(tokens))
            if pair in merge_rules
        ]:
            merged_id, position = min(candidates)
            tokens = [*tokens[:position], merged_id, *tokens[position + 2 :]]
        return tokens

    merges = Merges(
        [(*pair, merged_id) for pair, merged_id in merge_rules.items()],
        3 + len(merge_rules),
    )
    offsets, tokens = merges.encode(
        counts_to_offsets([len(word) for word in words]), np.array(sum(words, []))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
        merge_by_rank(word) for word in words
    ]
