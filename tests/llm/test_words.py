"""Tests that the batch helpers split words like the reference regex, regardless of batch slicing."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import expr

from farehouse.llm.minhash import MinHash
from farehouse.llm.runtime import map_text_batches, store
from farehouse.llm.words import (
    WordBatch,
    normalize_whitespace,
    window_hashes,
    word_count,
)
from tests.llm.brute_force import words_of
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_on_texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\n\t\x0b\x1c ", max_size=12), max_size=8), st.integers(1, 5)
)
def test_window_hashes_match_if_and_only_if_words_match(texts, length):
    batch = WordBatch(pa.array(["skipped", *texts])[1:])
    starts = batch.window_starts(length)
    windows = [
        tuple(words[start : start + length])
        for words in map(words_of, texts)
        for start in range(len(words) - length + 1)
    ]
    hashes = window_hashes(batch.hashes(), length)[starts].tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_word_count_and_normalize_whitespace_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, " a \n b\tc  "]
    assert evaluate_on_texts(spark, word_count("text"), texts) == [
        len(words_of(text)) for text in texts
    ]
    assert evaluate_on_texts(spark, normalize_whitespace("text"), texts[1:]) == [
        " ".join(words_of(text)) for text in texts[1:]
    ]


def test_batch_slicing_preserves_row_boundaries_and_order(spark):
    texts = [None, "x" * 5000, *map(str, range(100))]
    lengths = map_text_batches(pc.utf8_length, "int", "text", slice_bytes=1000)
    assert evaluate_on_texts(spark, lengths, texts) == [
        len(text or "") for text in texts
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    assert evaluate_on_texts(
        spark, map_text_batches(pc.utf8_upper, "string", expr("string(X'61FF')")), [""]
    ) == ["A�"]


def test_store_leaves_session_config_unchanged(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert store(spark.range(10).repartition(2)).count() == 10
    assert spark.conf.get(config_key) == original_value


def test_operators_unpickle_without_farehouse_installed(tmp_path):
    script = "import pickle, sys; sys.modules['farehouse'] = None; print(pickle.load(sys.stdin.buffer).bands)"
    payload = cloudpickle.dumps(MinHash())
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert int(result.stdout) == MinHash().bands
